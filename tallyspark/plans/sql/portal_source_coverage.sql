WITH kept AS (
  SELECT *, trim(mls_number) AS mid FROM portal_export
  WHERE NOT coalesce(lower(trim(property_type)) IN ('land', 'vacant land', 'farm', 'other'), false)
    AND NOT (region_type = 'zip' AND coalesce(trim(zip_or_postal_code) <> region_name, true))
), homes AS (
  SELECT region_type, region_name, mid, arg_max(source, exported_at) AS source FROM kept GROUP BY ALL
), sd AS (
  SELECT unnest(list_distinct([currentListing.vendorMlsId, regexp_replace(currentListing.vendorMlsId, '^[A-Za-z]+', '')])) AS mid,
         updatedAt, _id, coalesce(len(assets), 0) AS n
  FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING', 'CONTINGENT') AND NOT coalesce(toDelete, false)
), nw AS (SELECT mid, arg_min(n, (-updatedAt, _id)) AS n FROM sd GROUP BY mid),
j AS (
  SELECT h.*, CASE lower(trim(h.source)) WHEN 'ax mls' THEN 'AX MLS' WHEN 'cr data share' THEN 'CR Data Share'
      WHEN 'qf board' THEN 'QF Board' WHEN 'bn assoc' THEN 'BN Assoc' WHEN 'sp mls' THEN 'SP MLS' WHEN 'mv list' THEN 'MV List'
      WHEN 'eh board' THEN 'EH Board' ELSE 'other' END AS src, nw.n, nw.mid IS NOT NULL AS served
  FROM homes h LEFT JOIN nw ON nw.mid = h.mid
)
SELECT region_type, region_name, src AS source, count(*) AS sampled, count(*) FILTER (WHERE served) AS found,
  count(*) FILTER (WHERE served AND n < 3) AS under_3,
  100.0 * count(*) FILTER (WHERE served) / count(*) AS found_pct,
  CASE WHEN count(*) FILTER (WHERE served) > 0
       THEN 100.0 * (1 - count(*) FILTER (WHERE served AND n < 3) / count(*) FILTER (WHERE served)) END AS photo_pct
FROM j GROUP BY ALL
