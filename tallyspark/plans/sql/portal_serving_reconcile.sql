WITH kept AS (
  SELECT region_type, region_name, trim(mls_number) AS mls_number FROM portal_export
  WHERE NOT coalesce(lower(trim(property_type)) IN ('land', 'vacant land', 'farm', 'other'), false)
    AND NOT (region_type = 'zip' AND coalesce(trim(zip_or_postal_code) <> region_name, true))
), homes AS (SELECT DISTINCT * FROM kept),
served AS (
  SELECT DISTINCT unnest(list_distinct([currentListing.vendorMlsId, regexp_replace(currentListing.vendorMlsId, '^[A-Za-z]+', '')])) AS mid
  FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING', 'CONTINGENT') AND NOT coalesce(toDelete, false)
), fm AS (
  SELECT f.*, unnest(list_distinct([mlsid, regexp_replace(mlsid, '^[A-Za-z]+', '')])) AS mid FROM fact_listings f
), fr AS (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY modificationtimestamp DESC NULLS LAST, listingkeynumeric) AS rn FROM fm
), en AS (SELECT DISTINCT lower(trim(real_city)) AS c FROM city_lookup WHERE is_enabled AND real_city IS NOT NULL)
SELECT h.region_type, h.region_name, h.mls_number,
  CASE WHEN h.mls_number IN (SELECT mid FROM served) THEN 'served' WHEN f.mid IS NOT NULL THEN 'in_warehouse' ELSE 'not_ingested' END AS status,
  CASE WHEN h.mls_number IN (SELECT mid FROM served) OR f.mid IS NULL THEN NULL
       WHEN coalesce(f.is_duplicated, false) THEN 'duplicated'
       WHEN coalesce(f.is_filter, false) THEN 'filtered'
       WHEN lower(trim(f.real_city)) IS NULL OR lower(trim(f.real_city)) NOT IN (SELECT c FROM en) THEN 'city_not_enabled'
       WHEN f.zipcode IS NULL THEN 'zip_null'
       WHEN f.housetype IS NULL OR f.housetype = 'UNSUPPORTED' THEN 'type_unsupported'
       WHEN f.listingprice IS NULL OR f.listingprice < 30000 THEN 'price_low'
       WHEN f.house_status IS NULL OR f.house_status NOT IN ('Active', 'Pending') THEN 'status_inactive'
       WHEN f.publish_status IS NULL OR f.publish_status <> 200 THEN 'not_published'
       ELSE 'unexplained' END AS reason
FROM homes h LEFT JOIN fr f ON f.rn = 1 AND f.mid = h.mls_number
