SELECT 'status' AS grouping, status, NULL AS propertytype, NULL AS subtype, NULL AS source, count(*) AS listings, min(mlsid) AS sample_id
FROM fact_listings GROUP BY status
UNION ALL
SELECT 'subtype', NULL, NULL, subtype, NULL, count(*), min(mlsid) FROM fact_listings GROUP BY subtype
UNION ALL
SELECT 'type_subtype', NULL, propertytype, subtype, NULL, count(*), min(mlsid) FROM fact_listings GROUP BY propertytype, subtype
UNION ALL
SELECT 'source', NULL, NULL, NULL, originatingsystemname, count(*), min(mlsid) FROM fact_listings GROUP BY originatingsystemname
