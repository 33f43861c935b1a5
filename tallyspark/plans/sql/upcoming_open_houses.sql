WITH el AS (
  SELECT DISTINCT provider_id, property_id FROM mls_properties
  WHERE coalesce(display_address IS NOT NULL AND display_address <> ''
      AND street_number IS NOT NULL AND street_number NOT IN ('', ' ', '0') AND state = 'CA'
      AND lower(office_name) NOT IN ('brightkey homes', 'brightkey homes, inc.', 'brightkey homes inc', 'brightkey homes, inc')
      AND (is_residential_lease IS NULL OR is_residential_lease <> 'Y')
      AND listing_price >= 30000 AND mls_update_date > TIMESTAMP '2017-01-01', false)
), ev AS (
  SELECT o.provider_id, o.mlnumber AS listing_id,
    CAST(CASE WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(fromdate, '%Y-%m-%d')
         WHEN regexp_full_match(fromdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(fromdate, '%m/%d/%Y')
         WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}T00:00:00') THEN try_strptime(fromdate, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS start_date,
    CAST(CASE WHEN regexp_full_match(todate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(todate, '%Y-%m-%d')
         WHEN regexp_full_match(todate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(todate, '%m/%d/%Y')
         WHEN regexp_full_match(todate, '\d{4}-\d{2}-\d{2}T00:00:00') THEN try_strptime(todate, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS td,
    fromtime AS from_time, totime AS to_time
  FROM mls_open_houses o JOIN el ON el.provider_id = o.provider_id AND el.property_id = o.mlnumber
)
SELECT DISTINCT provider_id, listing_id, start_date, coalesce(td, start_date) AS end_date, from_time, to_time
FROM ev WHERE coalesce(td, start_date) > DATE '2026-06-29'
