WITH keys AS (SELECT DISTINCT provider_id, property_id AS mlsid FROM mls_properties),
pub AS (
  SELECT DISTINCT provider_id, mlsid FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
), f AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, mlsid ORDER BY modificationtimestamp DESC NULLS LAST, listingkeynumeric) AS rn
  FROM fact_listings
), en AS (SELECT DISTINCT lower(trim(real_city)) AS c FROM city_lookup WHERE is_enabled AND real_city IS NOT NULL)
SELECT k.provider_id, k.mlsid AS listing_id,
  CASE WHEN f.mlsid IS NULL THEN 'not_in_warehouse'
       WHEN coalesce(f.is_duplicated, false) THEN 'duplicated'
       WHEN coalesce(f.is_filter, false) THEN 'filtered'
       WHEN lower(trim(f.real_city)) IS NULL OR lower(trim(f.real_city)) NOT IN (SELECT c FROM en) THEN 'city_not_enabled'
       WHEN f.zipcode IS NULL THEN 'zip_null'
       WHEN f.housetype IS NULL OR f.housetype = 'UNSUPPORTED' THEN 'type_unsupported'
       WHEN f.listingprice IS NULL OR f.listingprice < 30000 THEN 'price_low'
       WHEN f.house_status IS NULL OR f.house_status NOT IN ('Active', 'Pending') THEN 'status_inactive'
       WHEN f.publish_status IS NULL OR f.publish_status <> 200 THEN 'not_published'
       ELSE 'unexplained' END AS reason
FROM keys k
LEFT JOIN f ON f.rn = 1 AND f.provider_id = k.provider_id AND f.mlsid = k.mlsid
WHERE NOT EXISTS (SELECT 1 FROM pub WHERE pub.provider_id = k.provider_id AND pub.mlsid = k.mlsid)
