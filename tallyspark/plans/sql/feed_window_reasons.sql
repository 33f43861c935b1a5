WITH found AS (
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class IN ('json', 'xml') AND entity = 'listing') WHERE rn = 1
), jgood AS (
  SELECT * FROM pages WHERE CASE WHEN feed_class = 'json' AND json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.value')) = 'ARRAY'
         AND NOT list_contains(json_keys(body), 'Message') ELSE false END
), jel AS (
  SELECT provider_id, fetch_id, page_no, unnest(range(CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT))) AS pos, body FROM jgood
), je AS (SELECT *, json_extract(body, '$.value[' || pos || ']') AS e FROM jel),
jr AS (
  SELECT provider_id, fetch_id, page_no, pos, true AS is_json, json_extract_string(e, '$.ListingId') AS listing_id,
    json_extract_string(e, '$.StandardStatus') AS status, json_extract_string(e, '$.StateOrProvince') AS state,
    TRY_CAST(json_extract_string(e, '$.ListPrice') AS DECIMAL(18,2)) AS price,
    TRY_CAST(json_extract_string(e, '$.LotSizeSquareFeet') AS BIGINT) AS lot_size, TRY_CAST(json_extract_string(e, '$.LivingArea') AS BIGINT) AS living_area,
    json_extract_string(e, '$.PostalCode') AS zip, json_extract_string(e, '$.UnparsedAddress') AS address,
    json_extract_string(e, '$.HouseType') AS house_type,
    TRY_CAST(regexp_extract(json_extract_string(e, '$.ModificationTimestamp'), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS modified
  FROM je
), xgood AS (
  SELECT provider_id, fetch_id, page_no,
    list_transform(string_split(regexp_replace(regexp_extract(body, '(?s)<COLUMNS>(.*?)</COLUMNS>', 1), '^\t|\t$', '', 'g'), chr(9)),
      lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#9;', chr(9)), '&amp;', '&')) AS cols,
    regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1) AS data
  FROM pages WHERE feed_class = 'xml' AND coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') = '0'
), xrows AS (SELECT provider_id, fetch_id, page_no, cols, unnest(data) AS raw, unnest(range(len(data))) AS pos FROM xgood),
xf AS (
  SELECT *, list_transform(string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)),
      lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#9;', chr(9)), '&amp;', '&')) AS f
  FROM xrows
), xm AS (SELECT *, map_from_entries(list_transform(range(1, len(cols) + 1), lambda i: {'k': cols[i], 'v': f[i]})) AS m FROM xf WHERE len(f) >= len(cols)),
xr AS (
  SELECT provider_id, fetch_id, page_no, pos, false AS is_json, m['ListingID'] AS listing_id, m['Status'] AS status, m['State'] AS state,
    TRY_CAST(m['ListPrice'] AS DECIMAL(18,2)) AS price, TRY_CAST(m['LotSize'] AS BIGINT) AS lot_size,
    CASE WHEN len(cols) = 16 THEN
      CASE WHEN list_bool_and(list_transform([m['Unit1Area'], m['Unit2Area'], m['Unit3Area'], m['Unit4Area']],
                                             lambda x: coalesce(trim(x) = '', true) OR TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))
           THEN list_sum(list_transform([m['Unit1Area'], m['Unit2Area'], m['Unit3Area'], m['Unit4Area']],
                                        lambda x: coalesce(TRY_CAST(trim(x) AS BIGINT), 0))) END
    ELSE TRY_CAST(trim(m['LivingArea']) AS BIGINT) END AS living_area,
    nullif(m['Zip'], '') AS zip, nullif(m['Address'], '') AS address, m['PropertyType'] AS house_type,
    TRY_CAST(regexp_extract(m['Modified'], '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS modified
  FROM xm
), src AS (
  SELECT DISTINCT provider_id, listing_id FROM (SELECT * FROM jr UNION ALL SELECT * FROM xr)
  WHERE modified > TIMESTAMP '2026-06-30 00:00:00' AND modified < TIMESTAMP '2026-06-30 23:50:00'
    AND coalesce(status NOT IN ('Withdrawn', 'Canceled', 'Closed', 'Expired', 'Delete'), true) AND state = 'CA'
    AND price IS NOT NULL AND lot_size IS NOT NULL AND living_area IS NOT NULL AND zip IS NOT NULL AND address IS NOT NULL
    AND coalesce(house_type <> 'UNSUPPORTED', true) AND listing_id IS NOT NULL
    AND (NOT is_json OR (NOT contains(listing_id, 'C') AND NOT contains(listing_id, 'R')))
), tgt AS (
  SELECT DISTINCT provider_id, mlsid AS listing_id FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
    AND modificationtimestamp > TIMESTAMP '2026-06-30 00:00:00' AND modificationtimestamp < TIMESTAMP '2026-06-30 23:50:00'
)
SELECT coalesce(s.provider_id, t.provider_id) AS provider_id, coalesce(s.listing_id, t.listing_id) AS listing_id,
  CASE WHEN s.listing_id IS NOT NULL AND t.listing_id IS NOT NULL THEN 'matched' WHEN s.listing_id IS NOT NULL THEN 'missing' ELSE 'surplus' END AS status
FROM src s FULL OUTER JOIN tgt t ON s.provider_id = t.provider_id AND s.listing_id = t.listing_id
), f AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, mlsid ORDER BY modificationtimestamp DESC NULLS LAST, listingkeynumeric) AS rn
  FROM fact_listings
), en AS (SELECT DISTINCT lower(trim(real_city)) AS c FROM city_lookup WHERE is_enabled AND real_city IS NOT NULL)
SELECT k.provider_id, k.listing_id,
  CASE WHEN f.mlsid IS NULL THEN 'not_in_warehouse'
       WHEN coalesce(f.is_duplicated, false) THEN 'duplicated'
       WHEN coalesce(f.is_filter, false) THEN 'filtered'
       WHEN f.real_city IS NULL OR lower(trim(f.real_city)) NOT IN (SELECT c FROM en) THEN 'city_not_enabled'
       WHEN f.zipcode IS NULL THEN 'zip_null'
       WHEN f.housetype IS NULL OR f.housetype = 'UNSUPPORTED' THEN 'type_unsupported'
       WHEN f.listingprice IS NULL OR f.listingprice < 30000 THEN 'price_low'
       WHEN f.house_status IS NULL OR f.house_status NOT IN ('Active', 'Pending') THEN 'status_inactive'
       WHEN f.publish_status IS NULL OR f.publish_status <> 200 THEN 'not_published'
       ELSE 'unexplained' END AS reason
FROM found k LEFT JOIN f ON f.rn = 1 AND f.provider_id = k.provider_id AND f.mlsid = k.listing_id
WHERE k.status = 'missing'
