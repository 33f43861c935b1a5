WITH json_rows AS (
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class = 'json') WHERE rn = 1
), good AS (
  SELECT *, TRY_CAST(json_extract_string(body, '$."@odata.count"') AS BIGINT) AS declared_total FROM pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.value')) = 'ARRAY'
    AND NOT list_contains(json_keys(body), 'Message')
), el AS (
  SELECT provider_id, fetch_id, page_no, declared_total, unnest(range(CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT))) AS position,
         body
  FROM good
), e AS (SELECT *, json_extract(body, '$.value[' || position || ']') AS e FROM el)
SELECT provider_id, fetch_id, page_no, CAST(position AS INTEGER) AS position,
  json_extract_string(e, '$.ListingId') AS listing_id, json_extract_string(e, '$.StandardStatus') AS status,
  TRY_CAST(json_extract_string(e, '$.ListPrice') AS DECIMAL(18,2)) AS price, json_extract_string(e, '$.StateOrProvince') AS state,
  TRY_CAST(json_extract_string(e, '$.LotSizeSquareFeet') AS BIGINT) AS lot_size, TRY_CAST(json_extract_string(e, '$.LivingArea') AS BIGINT) AS living_area,
  json_extract_string(e, '$.PostalCode') AS postal_code, json_extract_string(e, '$.HouseType') AS house_type,
  json_extract_string(e, '$.UnparsedAddress') AS address,
  coalesce(nullif(json_extract_string(e, '$.ListingAgentKeyNumeric'), ''), nullif(json_extract_string(e, '$.ListAgentKeyNumeric'), '')) AS agent_key,
  coalesce(CASE WHEN json_type(json_extract(e, '$.Media')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.Media')) END,
           TRY_CAST(json_extract_string(e, '$.PhotosCount') AS BIGINT), 0) AS photo_count,
  TRY_CAST(regexp_extract(json_extract_string(e, '$.ModificationTimestamp'), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS modified,
  declared_total
FROM e
), xml_rows AS (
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
), records AS (
  SELECT provider_id, fetch_id, page_no, position, listing_id, status, price, photo_count FROM json_rows
  UNION ALL
  SELECT provider_id, fetch_id, page_no, row_no, listing_id, status, price, photo_count FROM xml_rows WHERE accepted
), first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, listing_id ORDER BY fetch_id, page_no, position) AS rn
  FROM records WHERE listing_id IS NOT NULL
), r AS (SELECT * FROM first_rows WHERE rn = 1)
SELECT provider_id, listing_id, 'residential' AS rule FROM r WHERE provider_id IN (1, 2, 9) AND NOT EXISTS (
  SELECT 1 FROM mls_properties p WHERE p.provider_id = r.provider_id AND p.property_id = r.listing_id
    AND lower(p.property_type) IN ('residential', 'residential income'))
UNION ALL
SELECT provider_id, listing_id, 'origin' FROM r WHERE provider_id IN (5, 9) AND NOT EXISTS (
  SELECT 1 FROM mls_properties p WHERE p.provider_id = r.provider_id AND p.property_id = r.listing_id
    AND p.originatingsystemname = CASE r.provider_id WHEN 5 THEN 'spmls' ELSE 'ehboard' END)
UNION ALL
SELECT provider_id, listing_id, 'photo' FROM r WHERE provider_id = 2 AND coalesce(photo_count < 1, true)
UNION ALL
SELECT provider_id, listing_id, 'active' FROM r WHERE provider_id = 2 AND coalesce(status <> 'Active', true)
UNION ALL
SELECT provider_id, listing_id, 'price' FROM r WHERE provider_id IN (2, 5) AND coalesce(price < 30000, true)
