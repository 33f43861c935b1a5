WITH p AS (
  SELECT *, CASE provider_id WHEN 1 THEN 'axmls' WHEN 2 THEN 'crdata' WHEN 3 THEN 'qfboard' WHEN 4 THEN 'bnassoc'
            WHEN 5 THEN 'spmls' WHEN 7 THEN 'mvlist' WHEN 9 THEN 'ehboard' END AS own FROM mls_properties
)
SELECT DISTINCT provider_id, property_id, 'wrong_origin' AS rule FROM p WHERE coalesce(originatingsystemname <> own, true)
UNION
SELECT DISTINCT provider_id, property_id, 'price_missing' FROM p WHERE listing_price IS NULL OR listing_price = 0
UNION
SELECT DISTINCT provider_id, property_id, 'price_low' FROM p WHERE listing_price > 0 AND listing_price < 10000
