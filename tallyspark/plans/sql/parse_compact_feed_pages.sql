WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class = 'xml' AND entity = 'listing') WHERE rn = 1
), good AS (
  SELECT provider_id, fetch_id, page_no, TRY_CAST(regexp_extract(body, '<COUNT[^>]*\sRecords="([^"]*)"', 1) AS BIGINT) AS declared_total,
    len(string_split(regexp_replace(regexp_extract(body, '(?s)<COLUMNS>(.*?)</COLUMNS>', 1), '^\t|\t$', '', 'g'), chr(9))) = 16 AS multi,
    regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1) AS data
  FROM pages WHERE coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') = '0'
), rows AS (
  SELECT provider_id, fetch_id, page_no, declared_total, multi, unnest(data) AS raw, unnest(range(len(data))) AS row_no FROM good
), f AS (
  SELECT *, list_transform(string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)),
      lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#9;', chr(9)), '&amp;', '&')) AS f
  FROM rows
), a AS (SELECT *, len(f) >= CASE WHEN multi THEN 16 ELSE 13 END AS accepted, CASE WHEN multi THEN 3 ELSE 0 END AS o FROM f)
SELECT provider_id, fetch_id, page_no, CAST(row_no AS INTEGER) AS row_no, accepted,
  CASE WHEN accepted THEN nullif(f[6 + o], '') END AS listing_id,
  CASE WHEN accepted THEN nullif(f[9 + o], '') END AS status,
  CASE WHEN accepted THEN TRY_CAST(nullif(f[4 + o], '') AS DECIMAL(18,2)) END AS price,
  CASE WHEN accepted THEN nullif(f[5 + o], '') END AS city,
  CASE WHEN accepted THEN nullif(f[12 + o], '') END AS zip,
  CASE WHEN accepted THEN CASE WHEN multi THEN
      CASE WHEN list_bool_and(list_transform(f[1:4], lambda x: trim(x) = '' OR TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))
           THEN list_sum(list_transform(f[1:4], lambda x: coalesce(TRY_CAST(trim(x) AS BIGINT), 0))) END
    ELSE TRY_CAST(nullif(f[1], '') AS BIGINT) END END AS living_area,
  CASE WHEN accepted THEN TRY_CAST(nullif(f[2 + o], '') AS BIGINT) END AS lot_size,
  CASE WHEN accepted THEN TRY_CAST(nullif(f[7 + o], '') AS BIGINT) END AS photo_count,
  CASE WHEN accepted THEN nullif(f[13 + o], '') END AS agent_key,
  CASE WHEN accepted THEN nullif(f[10 + o], '') END AS property_type,
  CASE WHEN accepted THEN TRY_CAST(regexp_extract(nullif(f[11 + o], ''), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) END AS modified,
  declared_total
FROM a
