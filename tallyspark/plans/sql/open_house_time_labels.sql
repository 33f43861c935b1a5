WITH p AS (SELECT DISTINCT fromtime AS from_time, totime AS to_time FROM mls_open_houses),
t AS (
  SELECT from_time, to_time, trim(from_time) AS a, trim(to_time) AS b FROM p
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(x, '\d{1,2}:\d{2}') AND CAST(split_part(x, ':', 1) AS INT) BETWEEN 0 AND 23
              AND CAST(split_part(x, ':', 2) AS INT) <= 59
         THEN {'h': CASE WHEN CAST(split_part(x, ':', 1) AS INT) % 12 = 0 THEN 12 ELSE CAST(split_part(x, ':', 1) AS INT) % 12 END,
               'm': split_part(x, ':', 2), 's': CASE WHEN CAST(split_part(x, ':', 1) AS INT) < 12 THEN 'AM' ELSE 'PM' END}
         WHEN regexp_full_match(x, '(\d{1,2}):(\d{2})\s*([AaPp][Mm])')
              AND CAST(regexp_extract(x, '^(\d{1,2})', 1) AS INT) BETWEEN 1 AND 12
              AND CAST(regexp_extract(x, ':(\d{2})', 1) AS INT) <= 59
         THEN {'h': CAST(regexp_extract(x, '^(\d{1,2})', 1) AS INT), 'm': regexp_extract(x, ':(\d{2})', 1),
               's': upper(regexp_extract(x, '([AaPp][Mm])$', 1))} END AS v
  FROM (SELECT *, unnest([a, b]) AS x, generate_subscripts([a, b], 1) AS pos FROM t)
), j AS (
  SELECT from_time, to_time, a, b, max(v) FILTER (WHERE pos = 1) AS s, max(v) FILTER (WHERE pos = 2) AS e
  FROM parsed GROUP BY ALL
)
SELECT from_time, to_time,
  CASE WHEN a IS NULL OR b IS NULL OR a = '' OR b = '' OR a = '00:00' OR b = '00:00' OR s IS NULL OR e IS NULL THEN NULL
       WHEN s.s = e.s THEN s.h || ':' || s.m || '-' || e.h || ':' || e.m || e.s
       ELSE s.h || ':' || s.m || s.s || '-' || e.h || ':' || e.m || e.s END AS label
FROM j
