WITH q AS (
  SELECT * FROM mls_properties
  WHERE coalesce(display_address IS NOT NULL AND display_address <> ''
      AND street_number IS NOT NULL AND street_number NOT IN ('', ' ', '0') AND state = 'CA'
      AND lower(office_name) NOT IN ('brightkey homes', 'brightkey homes, inc.', 'brightkey homes inc', 'brightkey homes, inc')
      AND (is_residential_lease IS NULL OR is_residential_lease <> 'Y')
      AND listing_price > 30000 AND mls_update_date > TIMESTAMP '2017-01-01'
      AND city IS NOT NULL AND length(city) > 3 AND lower(city) NOT LIKE '%out of area%'
      AND lower(city) NOT LIKE '%outside area%' AND lower(city) NOT LIKE '%other%'
      AND (NOT regexp_matches(city, '[0-9]') OR lower(city) = '29 palms'), false)
), l AS (
  SELECT provider_id, property_id,
         bool_or(coalesce(length(regexp_replace(additional_remarks, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0, false)) AS r
  FROM q GROUP BY ALL
)
SELECT provider_id, count(*) AS eligible, count(*) FILTER (WHERE r) AS with_remarks FROM l GROUP BY provider_id
