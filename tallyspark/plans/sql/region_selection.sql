WITH r AS (SELECT DISTINCT region_type, region_name FROM portal_export)
SELECT r.region_type, r.region_name, s._id AS doc_id, s.currentListing.vendorMlsId AS listing_id
FROM r JOIN serving_listings s
  ON (r.region_type = 'zip' AND trim(s.location.zipCode) = r.region_name)
  OR (r.region_type = 'county' AND lower(trim(s.location.county)) = lower(trim(r.region_name)))
