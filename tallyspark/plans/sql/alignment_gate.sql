WITH pub AS (
  SELECT * FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
), s AS (SELECT mlsid AS listing_id, min(provider_id) AS p FROM pub GROUP BY 1),
idx AS (
  SELECT *, currentListing.vendorMlsId AS listing_id FROM serving_listings
  WHERE coalesce(currentListing.listingStatus IN ('ACTIVE', 'PENDING'), false) AND coalesce(toIndex, false) AND coalesce(NOT toDelete, false)
    AND currentListing.vendorMlsId IS NOT NULL
    AND length(regexp_replace(currentListing.vendorMlsId, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0
), t AS (
  SELECT listing_id, CASE upper(currentListing.mlsVendorType) WHEN 'AXMLS' THEN 1 WHEN 'CRDATA' THEN 2 WHEN 'QFBOARD' THEN 3
    WHEN 'BNASSOC' THEN 4 WHEN 'SPMLS' THEN 5 WHEN 'MVLIST' THEN 7 WHEN 'EHBOARD' THEN 9 END AS p,
    row_number() OVER (PARTITION BY listing_id ORDER BY updatedAt DESC, _id) AS rn
  FROM idx
), nd AS (
  SELECT currentListing.vendorMlsId AS listing_id, coalesce(len(assets), 0) = 0 AS no_assets,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), m AS (SELECT DISTINCT property_id AS listing_id FROM stage_tracking WHERE is_app_primary = false),
k AS (
  SELECT coalesce(s.listing_id, t.listing_id) AS listing_id,
    CASE WHEN s.listing_id IS NOT NULL AND t.listing_id IS NOT NULL THEN 'matched'
         WHEN s.listing_id IS NOT NULL AND s.listing_id IN (SELECT listing_id FROM m) THEN 'masked'
         WHEN s.listing_id IS NOT NULL THEN 'missing' ELSE 'surplus' END AS status,
    CASE WHEN s.listing_id IS NOT NULL THEN s.p ELSE t.p END AS provider_id
  FROM s FULL OUTER JOIN (SELECT * FROM t WHERE rn = 1) t ON s.listing_id = t.listing_id
), f AS (
  SELECT k.*, coalesce(k.status = 'matched' AND nd.no_assets, false) AS no_assets FROM k LEFT JOIN nd ON nd.rn = 1 AND nd.listing_id = k.listing_id
), g AS (
  SELECT provider_id, count(*) FILTER (WHERE status IN ('matched', 'masked', 'missing')) AS source,
    count(*) FILTER (WHERE status = 'missing') AS missing, count(*) FILTER (WHERE status = 'surplus') AS surplus,
    count(*) FILTER (WHERE no_assets) AS no_assets
  FROM f WHERE provider_id IS NOT NULL GROUP BY provider_id
  UNION ALL
  SELECT NULL, count(*) FILTER (WHERE status IN ('matched', 'masked', 'missing')), count(*) FILTER (WHERE status = 'missing'),
    count(*) FILTER (WHERE status = 'surplus'), count(*) FILTER (WHERE no_assets) FROM f
)
SELECT provider_id, source, missing, surplus, no_assets,
  CASE WHEN source > 0 THEN 100.0 * (missing + surplus + no_assets) / source END AS ratio,
  CASE WHEN source = 0 THEN 'no_data' WHEN 100.0 * (missing + surplus + no_assets) / source > 1 OR missing > 500 OR surplus > 500 THEN 'fail'
       ELSE 'pass' END AS verdict
FROM g
