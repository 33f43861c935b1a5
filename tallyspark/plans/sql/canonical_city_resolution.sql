WITH c AS (SELECT city, count(DISTINCT (provider_id, property_id)) AS listings FROM mls_properties GROUP BY city)
SELECT c.city, l.real_city, l.real_county,
       CASE WHEN l.real_city IS NULL THEN 'unknown' WHEN NOT l.is_enabled THEN 'disabled' ELSE 'ok' END AS status,
       c.listings
FROM c LEFT JOIN city_lookup l ON c.city = l.input_city
