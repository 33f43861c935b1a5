WITH d AS (
  SELECT currentListing.vendorMlsId AS property_id,
    bool_or(coalesce(currentListing.listingStatus IS NOT NULL AND currentListing.listingStatus NOT IN ('UNKNOWN', 'MLS_SOLD', 'OFF-MARKET')
      AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address')
      AND (currentListing.listingType IS NULL OR currentListing.listingType <> 'IN_HOUSE'), false)) AS any_on,
    bool_or(coalesce(currentListing.listingStatus IS NOT NULL AND currentListing.listingStatus NOT IN ('UNKNOWN', 'MLS_SOLD', 'OFF-MARKET')
      AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address')
      AND (currentListing.listingType IS NULL OR currentListing.listingType <> 'IN_HOUSE'), false)
      OR coalesce(currentListing.listingStatus IN ('UNKNOWN', 'MLS_SOLD', 'OFF-MARKET'), false)) AS any_served
  FROM serving_listings GROUP BY 1
)
SELECT t.property_id,
  CASE WHEN coalesce(t.is_app_primary, false) AND NOT coalesce(d.any_served, false) THEN 'primary_not_served'
       WHEN NOT coalesce(t.is_app_primary, false) AND coalesce(d.any_on, false) THEN 'non_primary_on_market' END AS finding
FROM stage_tracking t LEFT JOIN d ON d.property_id = t.property_id
WHERE t.last_update_date >= 1751328000000 AND finding IS NOT NULL
