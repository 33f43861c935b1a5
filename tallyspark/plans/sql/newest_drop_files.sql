WITH f AS (
  SELECT provider_id, entity, file_path, max(file_bytes) AS file_bytes, max(landed_at) AS landed_at
  FROM feed_landings WHERE feed_class = 'raw' GROUP BY ALL
), q AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, entity ORDER BY landed_at DESC, file_path) AS rn FROM f
  WHERE file_bytes > 2000 AND NOT contains(lower(file_path), 'test')
)
SELECT provider_id, entity, file_path, file_bytes, landed_at FROM q WHERE rn = 1
