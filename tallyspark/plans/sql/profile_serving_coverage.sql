WITH p AS (
  SELECT provider_id, property_id AS id, mls_update_date AS changed FROM mls_properties
  WHERE display_address IS NOT NULL AND display_address <> '' AND street_number NOT IN ('', ' ', '0') AND state = 'CA'
    AND lower(office_name) NOT IN ('brightkey homes', 'brightkey homes, inc.', 'brightkey homes inc', 'brightkey homes, inc')
    AND (is_residential_lease IS NULL OR is_residential_lease <> 'Y') AND listing_price >= 30000
), expected AS (
  SELECT DISTINCT 'settled' AS profile, provider_id, id FROM p
  WHERE changed > TIMESTAMP '2017-01-01' AND changed < TIMESTAMP '2026-06-30 19:00:00'
  UNION ALL SELECT DISTINCT 'undated', provider_id, id FROM p
  UNION ALL SELECT DISTINCT 'unsold', provider_id, mlsid FROM fact_listings
  WHERE house_status NOT IN ('UNKNOWN', 'Sold') AND housetype <> 'UNSUPPORTED' AND NOT is_duplicated AND NOT is_filter
    AND zipcode IS NOT NULL AND internetentirelistingdisplay
  UNION ALL SELECT DISTINCT 'benchmark', provider_id, mlsid FROM fact_listings
  WHERE status NOT IN ('Withdrawn', 'Canceled', 'Closed', 'Expired', 'Delete') AND NOT is_duplicated AND NOT is_filter
), served AS (
  SELECT DISTINCT currentListing.vendorMlsId AS id FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING') AND toIndex AND NOT toDelete
), c AS (
  SELECT profile, provider_id, count(*) AS expected, count(s.id) AS served, count(*) - count(s.id) AS missing
  FROM expected e LEFT JOIN served s ON s.id = e.id GROUP BY ALL
)
SELECT *, 100.0 * missing / expected AS ratio,
  CASE WHEN profile = 'benchmark' THEN CASE WHEN missing > 0 THEN 'fail' ELSE 'pass' END
       WHEN 100.0 * missing / expected > 1 OR missing > 500 THEN 'fail' ELSE 'pass' END AS verdict
FROM c
