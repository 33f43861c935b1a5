WITH a AS (
  SELECT * FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'CONTINGENT', 'PENDING')
    AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address') AND createdAt >= 1780272000
)
SELECT count(*) AS active, count(*) FILTER (WHERE hasOfferPrediction) AS with_prediction,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hasOfferPrediction) / count(*) ELSE 0.0 END AS coverage,
  count(*) > 0 AND count(*) FILTER (WHERE hasOfferPrediction) / count(*) >= 0.7 AS passes
FROM a
