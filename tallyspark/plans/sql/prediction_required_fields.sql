WITH a AS (
  SELECT * FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'CONTINGENT', 'PENDING')
    AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address')
)
SELECT _id AS doc_id, 'id' AS field FROM a WHERE _id IS NULL OR trim(_id) IN ('', '0')
UNION ALL
SELECT _id, 'external_id' FROM a WHERE currentListing.listingExternalId IS NULL OR trim(currentListing.listingExternalId) IN ('', '0')
UNION ALL
SELECT _id, 'price' FROM a WHERE currentListing.price IS NULL OR currentListing.price = 0
