WITH kept AS (
  SELECT *, trim(mls_number) AS mid FROM portal_export
  WHERE NOT coalesce(lower(trim(property_type)) IN ('land', 'vacant land', 'farm', 'other'), false)
    AND NOT (region_type = 'zip' AND coalesce(trim(zip_or_postal_code) <> region_name, true))
), homes AS (
  SELECT region_type, region_name, mid, arg_max(source, exported_at) AS source, arg_max(address, exported_at) AS address,
         arg_max(days_on_market, exported_at) AS dom FROM kept GROUP BY ALL
), served AS (
  SELECT DISTINCT unnest(list_distinct([currentListing.vendorMlsId, regexp_replace(currentListing.vendorMlsId, '^[A-Za-z]+', '')])) AS mid
  FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING', 'CONTINGENT') AND NOT coalesce(toDelete, false)
), miss AS (
  SELECT region_type, region_name, CASE lower(trim(source)) WHEN 'ax mls' THEN 'AX MLS' WHEN 'cr data share' THEN 'CR Data Share'
      WHEN 'qf board' THEN 'QF Board' WHEN 'bn assoc' THEN 'BN Assoc' WHEN 'sp mls' THEN 'SP MLS' WHEN 'mv list' THEN 'MV List'
      WHEN 'eh board' THEN 'EH Board' ELSE 'other' END AS source, mid, address, coalesce(TRY_CAST(dom AS BIGINT), 0) AS days
  FROM homes WHERE mid NOT IN (SELECT mid FROM served)
), best AS (SELECT region_type, region_name, source, arg_min((days, mid, address), (-days, mid)) AS b FROM miss GROUP BY ALL)
SELECT region_type, region_name, source, CASE WHEN b[1] > 0 THEN b[1] ELSE 0 END AS days,
  CASE WHEN b[1] > 0 THEN b[2] ELSE 'NA' END AS mls_number, CASE WHEN b[1] > 0 THEN b[3] ELSE 'NA' END AS address
FROM best
