SELECT _id AS doc_id,
  coalesce(currentListing.listingStatus IN ('ACTIVE', 'PENDING'), false) AND coalesce(toIndex, false) AND coalesce(NOT toDelete, false) AS indexed,
  coalesce(currentListing.listingStatus IS NOT NULL AND currentListing.listingStatus NOT IN ('UNKNOWN', 'MLS_SOLD', 'OFF-MARKET')
    AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address')
    AND (currentListing.listingType IS NULL OR currentListing.listingType <> 'IN_HOUSE'), false) AS on_market,
  coalesce(currentListing.listingStatus IN ('UNKNOWN', 'MLS_SOLD', 'OFF-MARKET'), false) AS off_market,
  coalesce(currentListing.listingStatus IN ('ACTIVE', 'PENDING', 'CONTINGENT'), false) AS prediction_eligible
FROM serving_listings
