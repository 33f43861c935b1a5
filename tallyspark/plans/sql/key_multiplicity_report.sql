WITH t AS (SELECT *, coalesce(length(regexp_replace(property_id, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) = 0, true) AS empty FROM mls_properties)
SELECT provider_id, property_id, 'repeated' AS kind, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (empty) FROM t t2 WHERE t2.provider_id = t.provider_id AND t2.property_id = t.property_id)) AS distinct_rows
FROM t WHERE NOT empty GROUP BY provider_id, property_id HAVING count(*) > 1
UNION ALL
SELECT provider_id, NULL, 'empty', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (empty) FROM t t2 WHERE t2.provider_id = t.provider_id AND t2.empty))
FROM t WHERE empty GROUP BY provider_id
