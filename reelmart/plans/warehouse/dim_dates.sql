WITH days AS (
    SELECT DATE '1900-01-01' AS fdate
    UNION ALL
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
)
SELECT strftime(fdate, '%Y%m%d')::INT AS date_id, fdate,
       year(fdate)::INT AS "year", month(fdate)::INT AS "month", day(fdate)::INT AS "day",
       (isodow(fdate) - 1)::INT AS dow, dayname(fdate) AS dow_name, monthname(fdate) AS month_name,
       quarter(fdate)::INT AS "quarter",
       year(fdate) || '-' || month(fdate) AS "y-m", year(fdate) || '-' || quarter(fdate) AS "y-q"
FROM days
