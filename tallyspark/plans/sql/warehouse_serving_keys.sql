WITH s AS (
  SELECT mlsid AS listing_id, count(*) AS n FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
  GROUP BY 1
), ta AS (
  SELECT currentListing.vendorMlsId AS listing_id FROM serving_listings
  WHERE coalesce(currentListing.listingStatus IN ('ACTIVE', 'PENDING'), false) AND coalesce(toIndex, false) AND coalesce(NOT toDelete, false)
), t AS (
  SELECT listing_id, count(*) AS n FROM ta
  WHERE listing_id IS NOT NULL AND length(regexp_replace(listing_id, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0
  GROUP BY 1
), m AS (SELECT DISTINCT property_id AS listing_id FROM stage_tracking WHERE is_app_primary = false)
SELECT coalesce(s.listing_id, t.listing_id) AS listing_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
  CASE WHEN s.n IS NOT NULL AND t.n IS NOT NULL THEN 'matched'
       WHEN s.n IS NOT NULL AND s.listing_id IN (SELECT listing_id FROM m) THEN 'masked'
       WHEN s.n IS NOT NULL THEN 'missing' ELSE 'surplus' END AS status
FROM s FULL OUTER JOIN t ON s.listing_id = t.listing_id
UNION ALL
SELECT NULL, 0, count(*), 'empty_key' FROM ta
WHERE listing_id IS NULL OR length(regexp_replace(listing_id, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) = 0
HAVING count(*) > 0
