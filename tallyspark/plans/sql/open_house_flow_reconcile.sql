WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn FROM open_house_pages) WHERE rn = 1
), jgood AS (
  SELECT * FROM pages WHERE CASE WHEN feed_class = 'json' AND json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.value')) = 'ARRAY'
         AND NOT list_contains(json_keys(body), 'Message') ELSE false END
), je AS (
  SELECT provider_id, fetch_id, page_no, pos, json_extract(body, '$.value[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT))) AS pos FROM jgood)
), xgood AS (
  SELECT *, string_split(regexp_replace(regexp_extract(body, '(?s)<COLUMNS>(.*?)</COLUMNS>', 1), '^\t|\t$', '', 'g'), chr(9)) AS cols,
    regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1) AS data
  FROM pages WHERE feed_class = 'xml' AND coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') = '0'
), xf AS (
  SELECT *, string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)) AS f
  FROM (SELECT provider_id, fetch_id, page_no, cols, unnest(data) AS raw, unnest(range(len(data))) AS pos FROM xgood)
), texts AS (
  SELECT provider_id, fetch_id, page_no, pos,
    coalesce(nullif(json_extract_string(e, '$.OpenHouseKey'), ''), nullif(json_extract_string(e, '$.EventRid'), '')) AS k,
    coalesce(nullif(json_extract_string(e, '$.ListingId'), ''), nullif(json_extract_string(e, '$.ListingRid'), '')) AS l,
    coalesce(nullif(json_extract_string(e, '$.StartTime'), ''), nullif(json_extract_string(e, '$.OpensAt'), '')) AS s,
    coalesce(nullif(json_extract_string(e, '$.EndTime'), ''), nullif(json_extract_string(e, '$.ClosesAt'), '')) AS t
  FROM je
  UNION ALL
  SELECT provider_id, fetch_id, page_no, pos,
    nullif(f[coalesce(list_position(cols, 'OpenHouseKey'), list_position(cols, 'EventRid'))], ''),
    nullif(f[coalesce(list_position(cols, 'ListingId'), list_position(cols, 'ListingRid'))], ''),
    nullif(f[coalesce(list_position(cols, 'StartTime'), list_position(cols, 'OpensAt'))], ''),
    nullif(f[coalesce(list_position(cols, 'EndTime'), list_position(cols, 'ClosesAt'))], '')
  FROM xf WHERE len(f) >= len(cols)
), feed AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, event_key ORDER BY fetch_id DESC, page_no DESC, pos DESC) AS rn
  FROM (SELECT provider_id, fetch_id, page_no, pos, TRY_CAST(k AS BIGINT) AS event_key, l AS listing_id,
          TRY_CAST(s AS TIMESTAMP) AS starts, TRY_CAST(t AS TIMESTAMP) AS ends FROM texts)
  WHERE event_key IS NOT NULL
), pub AS (
  SELECT DISTINCT provider_id, mlsid FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
), docs AS (
  SELECT currentListing.vendorMlsId AS id, openHouse,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), served AS (SELECT id, unnest(openHouse).timestamp AS ts FROM docs WHERE rn = 1)
SELECT f.provider_id, f.event_key, f.listing_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM pub p WHERE p.provider_id = f.provider_id AND p.mlsid = f.listing_id) THEN 'not_published'
       WHEN NOT EXISTS (SELECT 1 FROM dim_open_houses d WHERE d.provider_id = f.provider_id AND d.openhousekey = f.event_key) THEN 'missing_in_warehouse'
       WHEN NOT EXISTS (SELECT 1 FROM dim_open_houses d WHERE d.provider_id = f.provider_id AND d.openhousekey = f.event_key
                          AND d.openhousestarttime IS NOT DISTINCT FROM f.starts AND d.openhouseendtime IS NOT DISTINCT FROM f.ends) THEN 'time_differs'
       WHEN NOT EXISTS (SELECT 1 FROM served s WHERE s.id = f.listing_id AND s.ts = epoch_ms(f.starts + INTERVAL 8 HOUR)) THEN 'missing_in_serving'
       ELSE 'matched' END AS status
FROM feed f WHERE f.rn = 1
UNION ALL
SELECT DISTINCT d.provider_id, d.openhousekey, CAST(NULL AS VARCHAR), 'surplus' FROM dim_open_houses d
WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.provider_id = d.provider_id AND f.event_key = d.openhousekey)
