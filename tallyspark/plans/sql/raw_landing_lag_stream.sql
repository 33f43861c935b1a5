WITH r AS (
  SELECT provider_id, landed_at, TRY_CAST(strptime(regexp_extract(file_path, '^[^/]+/[^/]+/(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d') AS DATE) AS d
  FROM feed_landings WHERE feed_class = 'raw' AND regexp_matches(file_path, '^[^/]+/[^/]+/\d{4}/\d{2}/\d{2}/')
)
SELECT provider_id, CAST(landed_at AS DATE) AS landed_day, count(*) AS records,
  count(*) FILTER (WHERE landed_at >= CAST(d AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_records
FROM r WHERE d IS NOT NULL GROUP BY ALL
