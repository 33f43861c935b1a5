WITH d AS (
  SELECT currentListing.listingExternalId AS lid, currentListing.price AS asked,
         row_number() OVER (PARTITION BY currentListing.listingExternalId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'CONTINGENT', 'PENDING')
    AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address') AND hasOfferPrediction
    AND currentListing.listingExternalId IS NOT NULL
), p AS (
  SELECT listingId AS lid, pricePrediction.price AS predicted,
         row_number() OVER (PARTITION BY listingId ORDER BY updatedAt DESC) AS rn
  FROM price_predictions WHERE listingId IS NOT NULL
), j AS (
  SELECT p.lid, p.predicted, d.asked, round(CAST(p.predicted AS DECIMAL(38, 10)) / d.asked, 3) AS r
  FROM p JOIN d ON p.rn = 1 AND d.rn = 1 AND p.lid = d.lid
  WHERE p.predicted IS NOT NULL AND d.asked IS NOT NULL AND d.asked > 0
)
SELECT lid AS listing_id, predicted, asked, CAST(r AS DECIMAL(10, 3)) AS ratio, r < 0.85 OR r > 1.15 AS fault FROM j
