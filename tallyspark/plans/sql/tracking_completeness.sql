WITH valid AS (SELECT DISTINCT input_city FROM city_lookup WHERE real_city IS NOT NULL AND is_enabled),
l AS (
  SELECT provider_id, property_id, bool_or(city IN (SELECT input_city FROM valid)) AS valid FROM mls_properties GROUP BY ALL
), s AS (
  SELECT l.provider_id,
    CASE WHEN NOT coalesce(l.valid, false) THEN 'unknown_city' WHEN t.property_id IS NULL THEN 'missing'
         WHEN t.is_app_primary IS NULL OR t.mapper_timestamp IS NULL OR t.enrichment_timestamp IS NULL
              OR t.duplicate_cleaner_timestamp IS NULL THEN 'broken' ELSE 'ok' END AS state
  FROM l LEFT JOIN stage_tracking t ON t.property_id = l.property_id
), g AS (
  SELECT provider_id, count(*) AS source, count(*) FILTER (WHERE state = 'missing') AS missing,
    count(*) FILTER (WHERE state = 'broken') AS broken, count(*) FILTER (WHERE state = 'unknown_city') AS unknown_city
  FROM s GROUP BY 1
)
SELECT *, CASE WHEN source > 0 THEN 100.0 * (missing + broken) / source END AS ratio,
  CASE WHEN source = 0 THEN 'no_data' WHEN 100.0 * (missing + broken) / source > 1 OR missing > 500 OR broken > 500 THEN 'fail' ELSE 'pass' END AS verdict
FROM g
