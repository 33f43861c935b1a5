WITH l AS (
  SELECT provider_id, property_id,
    bool_or(coalesce(length(regexp_replace(additional_remarks, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false)) AS r
  FROM mls_properties GROUP BY ALL
), f AS (
  SELECT provider_id, mlsid AS property_id,
    bool_or(coalesce(length(regexp_replace(publicremarks, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false)) AS kept
  FROM fact_listings GROUP BY ALL
), d AS (
  SELECT currentListing.vendorMlsId AS property_id,
    coalesce(length(regexp_replace(description, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false) AS described,
    row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
)
SELECT l.provider_id, count(*) AS listings, count(*) FILTER (WHERE r) AS with_remarks,
  count(*) FILTER (WHERE r AND f.kept) AS mirror_kept, count(*) FILTER (WHERE r AND NOT f.kept) AS mirror_lost,
  count(*) FILTER (WHERE r AND f.kept IS NULL) AS mirror_absent, count(*) FILTER (WHERE r AND d.described) AS served
FROM l LEFT JOIN f USING (provider_id, property_id) LEFT JOIN d ON d.rn = 1 AND d.property_id = l.property_id
GROUP BY l.provider_id
