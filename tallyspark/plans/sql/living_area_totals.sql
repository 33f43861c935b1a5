WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class = 'xml' AND entity = 'listing') WHERE rn = 1
), good AS (
  SELECT provider_id, fetch_id, page_no, regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1) AS data
  FROM pages WHERE coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') = '0'
    AND len(string_split(regexp_replace(regexp_extract(body, '(?s)<COLUMNS>(.*?)</COLUMNS>', 1), '^\t|\t$', '', 'g'), chr(9))) = 16
), rows AS (SELECT provider_id, fetch_id, page_no, unnest(data) AS raw, unnest(range(len(data))) AS row_no FROM good),
f AS (SELECT *, string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)) AS f FROM rows)
SELECT provider_id, fetch_id, page_no, CAST(row_no AS INTEGER) AS row_no, nullif(f[9], '') AS listing_id,
  CASE WHEN list_bool_and(list_transform(f[1:4], lambda x: trim(x) = '' OR TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))
       THEN list_sum(list_transform(f[1:4], lambda x: coalesce(TRY_CAST(trim(x) AS BIGINT), 0))) END AS total_area
FROM f WHERE len(f) >= 16
