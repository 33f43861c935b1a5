WITH a AS (
  SELECT * FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'CONTINGENT', 'PENDING')
    AND (location.address1 IS NULL OR location.address1 <> 'Undisclosed Address')
), cov AS (
  SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hasOfferPrediction) / count(*) ELSE 0.0 END AS coverage,
         count(*) > 0 AND count(*) FILTER (WHERE hasOfferPrediction) / count(*) >= 0.7 AS coverage_pass
  FROM a WHERE createdAt >= 1780272000
), d AS (
  SELECT currentListing.listingExternalId AS lid, currentListing.price AS asked,
         row_number() OVER (PARTITION BY currentListing.listingExternalId ORDER BY updatedAt DESC, _id) AS rn
  FROM a WHERE hasOfferPrediction AND currentListing.listingExternalId IS NOT NULL
), p AS (
  SELECT listingId AS lid, pricePrediction.price AS predicted, predictions,
         row_number() OVER (PARTITION BY listingId ORDER BY updatedAt DESC) AS rn
  FROM price_predictions WHERE listingId IS NOT NULL
), band AS (
  SELECT count(*) AS compared,
         count(*) FILTER (WHERE round(CAST(p.predicted AS DECIMAL(38, 10)) / d.asked, 3) NOT BETWEEN 0.85 AND 1.15) AS band_faults
  FROM p JOIN d ON p.rn = 1 AND d.rn = 1 AND p.lid = d.lid
  WHERE p.predicted IS NOT NULL AND d.asked IS NOT NULL AND d.asked > 0
), w AS (
  SELECT list_reduce(list_prepend({'amax': 0::DECIMAL(18,2), 'af': 0, 'pmax': 90.0::DOUBLE, 'pf': 0, 'a': NULL::DECIMAL(18,2), 'p': NULL::DOUBLE},
           list_transform(coalesce(predictions, []), lambda x: {'amax': 0::DECIMAL(18,2), 'af': 0, 'pmax': 0.0::DOUBLE, 'pf': 0, 'a': x.amount, 'p': x.probability})),
      lambda acc, x: {
        'amax': CASE WHEN coalesce(x.a > acc.amax, false) THEN x.a ELSE acc.amax END,
        'af': acc.af + CASE WHEN coalesce(x.a > acc.amax, false) THEN 0 ELSE 1 END,
        'pmax': CASE WHEN coalesce(x.p > acc.pmax, false) THEN x.p ELSE acc.pmax END,
        'pf': acc.pf + CASE WHEN coalesce(x.p > acc.pmax, false) THEN 0 ELSE 1 END,
        'a': NULL::DECIMAL(18,2), 'p': NULL::DOUBLE}) AS r
  FROM p WHERE rn = 1
), curves AS (SELECT count(*) AS curves, count(*) FILTER (WHERE r.af > 0 OR r.pf > 0) AS curve_faults FROM w),
req AS (
  SELECT count(DISTINCT _id) AS required_faults FROM a
  WHERE _id IS NULL OR trim(_id) IN ('', '0') OR currentListing.listingExternalId IS NULL
     OR trim(currentListing.listingExternalId) IN ('', '0') OR currentListing.price IS NULL OR currentListing.price = 0
)
SELECT coverage, coverage_pass, compared, band_faults, curves, curve_faults, required_faults,
  CASE WHEN coverage_pass AND compared > 0 AND band_faults = 0 AND curve_faults = 0 AND required_faults = 0 THEN 'pass' ELSE 'fail' END AS verdict
FROM cov, band, curves, req
