WITH d AS (
  SELECT CASE upper(currentListing.mlsVendorType) WHEN 'AXMLS' THEN 1 WHEN 'CRDATA' THEN 2 WHEN 'QFBOARD' THEN 3
    WHEN 'BNASSOC' THEN 4 WHEN 'SPMLS' THEN 5 WHEN 'MVLIST' THEN 7 WHEN 'EHBOARD' THEN 9 END AS provider_id,
    substr(trim(location.zipCode), 1, 5) AS zip_code, coalesce(location.inServiceArea, false) AS f
  FROM serving_listings WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING')
), l AS (
  SELECT provider_id, zip_code, bool_or(f) AS lf FROM d
  WHERE provider_id IS NOT NULL AND zip_code IS NOT NULL AND zip_code <> '' GROUP BY provider_id, zip_code
), c AS (
  SELECT p.provider_id, g.name AS zip_code, coalesce(g.in_service_area, false) AS cf
  FROM geo_areas g, (SELECT DISTINCT provider_id FROM l) p WHERE g.level = 1
)
SELECT coalesce(l.provider_id, c.provider_id) AS provider_id, coalesce(l.zip_code, c.zip_code) AS zip_code,
  CASE WHEN l.lf IS NOT NULL AND c.cf IS NOT NULL THEN CASE WHEN l.lf = c.cf THEN 'covered' ELSE 'flag_differs' END
       WHEN l.lf IS NOT NULL THEN 'missing_coverage' ELSE 'unlisted' END AS status
FROM l FULL OUTER JOIN c ON l.provider_id = c.provider_id AND l.zip_code = c.zip_code
WHERE l.lf IS NOT NULL OR c.cf
