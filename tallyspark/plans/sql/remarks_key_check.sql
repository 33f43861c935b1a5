WITH src AS (
  SELECT property_id AS k, min(provider_id) AS p FROM mls_properties
  WHERE coalesce(length(regexp_replace(additional_remarks, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false)
  GROUP BY 1
), tgt0 AS (
  SELECT currentListing.vendorMlsId AS k,
    CASE upper(currentListing.mlsVendorType) WHEN 'AXMLS' THEN 1 WHEN 'CRDATA' THEN 2 WHEN 'QFBOARD' THEN 3
    WHEN 'BNASSOC' THEN 4 WHEN 'SPMLS' THEN 5 WHEN 'MVLIST' THEN 7 WHEN 'EHBOARD' THEN 9 END AS p,
    coalesce(length(regexp_replace(currentListing.vendorMlsId, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false) AS ok
  FROM serving_listings
  WHERE coalesce(length(regexp_replace(description, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false)
), tgt AS (SELECT k, min(p) AS p, count(*) AS n FROM tgt0 WHERE ok GROUP BY 1),
m AS (SELECT DISTINCT property_id AS k FROM stage_tracking WHERE is_app_primary = false),
keys AS (
  SELECT coalesce(src.p, tgt.p) AS provider_id,
    CASE WHEN src.k IS NOT NULL AND tgt.k IS NOT NULL THEN 'matched'
         WHEN src.k IS NOT NULL AND src.k IN (SELECT k FROM m) THEN 'masked'
         WHEN src.k IS NOT NULL THEN 'missing' ELSE 'surplus' END AS status,
    CASE WHEN src.k IS NOT NULL AND tgt.k IS NOT NULL THEN tgt.n - 1 ELSE 0 END AS dup
  FROM src FULL OUTER JOIN tgt ON src.k = tgt.k
), per AS (
  SELECT provider_id, count(*) FILTER (WHERE status = 'matched') AS matched, count(*) FILTER (WHERE status = 'masked') AS masked,
    count(*) FILTER (WHERE status = 'missing') AS missing, count(*) FILTER (WHERE status = 'surplus') AS surplus, sum(dup) AS duplicates
  FROM keys WHERE provider_id IS NOT NULL GROUP BY 1
), em AS (SELECT p AS provider_id, count(*) AS empty_keys FROM tgt0 WHERE NOT ok AND p IS NOT NULL GROUP BY 1),
o AS (
  SELECT coalesce(per.provider_id, em.provider_id) AS provider_id, coalesce(matched, 0) AS matched, coalesce(masked, 0) AS masked,
    coalesce(missing, 0) AS missing, coalesce(surplus, 0) AS surplus, coalesce(duplicates, 0) AS duplicates,
    coalesce(empty_keys, 0) AS empty_keys
  FROM per FULL OUTER JOIN em ON per.provider_id = em.provider_id
)
SELECT *, CASE WHEN missing > 500 OR surplus > 500 OR empty_keys > 0 THEN 'fail' WHEN missing > 0 OR surplus > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM o
