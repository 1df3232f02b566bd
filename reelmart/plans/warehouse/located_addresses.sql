SELECT a.address_id, a.address, a.address2, a.district, a.postal_code, a.phone,
       city.name AS city, country.name AS country
FROM address a
LEFT JOIN lookup city ON city.kind = 'city' AND city.lookup_id = a.city_id
LEFT JOIN lookup country ON country.kind = 'country' AND country.lookup_id = city.country_id
