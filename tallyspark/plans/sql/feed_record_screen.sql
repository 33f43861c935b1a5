WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class = 'json') WHERE rn = 1
), good AS (
  SELECT * FROM pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.value')) = 'ARRAY'
    AND NOT list_contains(json_keys(body), 'Message')
), el AS (
  SELECT provider_id, fetch_id, page_no, unnest(range(CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT))) AS position, body FROM good
), e AS (SELECT *, json_extract(body, '$.value[' || position || ']') AS e FROM el),
r AS (
  SELECT provider_id, fetch_id, page_no, position, json_extract_string(e, '$.ListingId') AS listing_id,
    json_extract_string(e, '$.StandardStatus') AS status, json_extract_string(e, '$.StateOrProvince') AS state,
    TRY_CAST(json_extract_string(e, '$.ListPrice') AS DECIMAL(18,2)) AS price,
    TRY_CAST(json_extract_string(e, '$.LotSizeSquareFeet') AS BIGINT) AS lot_size, TRY_CAST(json_extract_string(e, '$.LivingArea') AS BIGINT) AS living_area,
    json_extract_string(e, '$.PostalCode') AS postal_code, json_extract_string(e, '$.HouseType') AS house_type,
    json_extract_string(e, '$.UnparsedAddress') AS address,
    coalesce(nullif(json_extract_string(e, '$.ListingAgentKeyNumeric'), ''), nullif(json_extract_string(e, '$.ListAgentKeyNumeric'), '')) AS agent_key,
    coalesce(CASE WHEN json_type(json_extract(e, '$.Media')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.Media')) END,
             TRY_CAST(json_extract_string(e, '$.PhotosCount') AS BIGINT), 0) AS photo_count
  FROM e
), q AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, listing_id ORDER BY fetch_id, page_no, position) AS k FROM r
  WHERE coalesce(status NOT IN ('Withdrawn', 'Canceled', 'Closed', 'Expired', 'Delete'), true) AND state = 'CA'
    AND price IS NOT NULL AND lot_size IS NOT NULL AND living_area IS NOT NULL AND postal_code IS NOT NULL AND address IS NOT NULL
    AND coalesce(house_type <> 'UNSUPPORTED', true) AND NOT contains(listing_id, 'C') AND NOT contains(listing_id, 'R')
)
SELECT provider_id, listing_id, photo_count, agent_key FROM q WHERE k = 1
