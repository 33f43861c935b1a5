WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class IN ('json', 'xml')) WHERE rn = 1
), p AS (
  SELECT provider_id, entity, fetch_id, page_no,
    CASE WHEN feed_class = 'json' THEN NOT (json_valid(body) AND json_type(body) = 'OBJECT'
                                            AND json_type(json_extract(body, '$.value')) = 'ARRAY'
                                            AND NOT list_contains(json_keys(body), 'Message'))
         ELSE coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') <> '0' END AS error_page,
    CASE WHEN feed_class = 'json' THEN TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$."@odata.count"') END AS BIGINT)
         ELSE TRY_CAST(regexp_extract(body, '<COUNT[^>]*\sRecords="([^"]*)"', 1) AS BIGINT) END AS declared,
    CASE WHEN feed_class = 'json' THEN coalesce(CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.value')) = 'ARRAY'
                                                      THEN json_array_length(json_extract(body, '$.value')) END, 0)
         ELSE len(regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1)) END AS records
  FROM pages
)
SELECT provider_id, entity, fetch_id, count(DISTINCT page_no) AS pages, count(*) FILTER (WHERE error_page) AS error_pages,
  sum(records) AS records, max(declared) AS declared,
  CASE WHEN max(declared) IS NULL THEN 'unknown' WHEN sum(records) = max(declared) THEN 'complete'
       WHEN sum(records) < max(declared) THEN 'short' ELSE 'over' END AS status
FROM p GROUP BY ALL
