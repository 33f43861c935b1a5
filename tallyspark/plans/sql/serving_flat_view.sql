WITH d AS (
  SELECT *, currentListing.vendorMlsId AS listing_id,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
)
SELECT listing_id, _id AS doc_id, currentListing.listingStatus AS status, location.zipCode AS zip_code,
       location.county AS county, location.address1 AS address, coalesce(len(assets), 0) AS photo_count,
       CASE WHEN hasOpenHouse THEN coalesce(len(openHouse), 0) ELSE 0 END AS event_count,
       list_filter(expertsInfo, lambda e: e.type = 'listing-agent')[1].agentName AS agent_name,
       updatedAt AS updated_at
FROM d WHERE rn = 1
