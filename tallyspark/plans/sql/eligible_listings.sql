WITH p AS (
  SELECT *,
    coalesce(display_address IS NOT NULL AND display_address <> ''
      AND street_number IS NOT NULL AND street_number NOT IN ('', ' ', '0')
      AND state = 'CA'
      AND lower(office_name) NOT IN ('brightkey homes', 'brightkey homes, inc.', 'brightkey homes inc', 'brightkey homes, inc')
      AND (is_residential_lease IS NULL OR is_residential_lease <> 'Y'), false) AS common_ok,
    coalesce(city IS NOT NULL AND length(city) > 3 AND lower(city) NOT LIKE '%out of area%'
      AND lower(city) NOT LIKE '%outside area%' AND lower(city) NOT LIKE '%other%', false) AS city_ok,
    coalesce(NOT regexp_matches(city, '[0-9]'), false) AS no_digit
  FROM mls_properties
)
SELECT DISTINCT 'standalone' AS profile, provider_id, property_id FROM p
WHERE common_ok AND coalesce(listing_price > 30000, false) AND coalesce(mls_update_date > TIMESTAMP '2017-01-01', false)
  AND city_ok AND (no_digit OR coalesce(lower(city) = '29 palms', false))
UNION ALL
SELECT DISTINCT 'six_months', provider_id, property_id FROM p
WHERE common_ok AND coalesce(listing_price > 30000, false)
  AND coalesce(last_update_date > TIMESTAMP '2026-01-02 00:00:00' AND last_update_date < TIMESTAMP '2026-06-30 19:00:00', false)
  AND city_ok AND no_digit
UNION ALL
SELECT DISTINCT 'joined', provider_id, property_id FROM p
WHERE common_ok AND coalesce(listing_price >= 30000, false) AND coalesce(mls_update_date > TIMESTAMP '2017-01-01', false)
