-- Every line with its table's columns, written name:type, with a ? if the column may be null.
WITH layouts (table_name, files, layout) AS (
    VALUES
    ('rental', 'rental\.csv', [
        'rental_id:bigint', 'rental_date:timestamp', 'inventory_id:bigint', 'customer_id:bigint',
        'return_date:timestamp?', 'staff_id:bigint', 'last_update:timestamp']),
    ('customer', 'customer\.csv', [
        'customer_id:bigint', 'store_id:bigint', 'first_name:text', 'last_name:text', 'email:text?',
        'address_id:bigint', 'activebool:boolean', 'create_date:date', 'last_update:timestamp?',
        'active:int?']),
    ('film', 'film\.csv', [
        'film_id:bigint', 'title:text', 'description:text?', 'release_year:int?',
        'language_id:bigint', 'original_language_id:bigint?', 'rental_duration:smallint',
        'rental_rate:decimal4', 'length:smallint?', 'replacement_cost:decimal5', 'rating:text?',
        'last_update:timestamp', 'special_features:list?', 'fulltext:text']),
    ('payment', 'payment_p2022_0[1-7]\.csv', [
        'payment_id:bigint', 'customer_id:bigint', 'staff_id:bigint', 'rental_id:bigint',
        'amount:decimal5', 'payment_date:timestamp'])
)
SELECT line_id, file_name, line, table_name, layout, string_split(line, chr(9)) AS fields
FROM extract_line LEFT JOIN layouts ON regexp_full_match(file_name, files)
