SELECT mls, date_trunc('hour', mapper_timestamp) AS window_start, count(*) AS "rows",
  count(*) FILTER (WHERE duplicate_cleaner_timestamp IS NOT NULL) AS complete,
  max(date_diff('second', mapper_timestamp, duplicate_cleaner_timestamp)) AS max_latency_s
FROM stage_tracking WHERE mapper_timestamp IS NOT NULL GROUP BY ALL
