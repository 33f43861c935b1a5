WITH l AS (SELECT DISTINCT provider_id, property_id FROM mls_properties),
e AS (
  SELECT DISTINCT * FROM mls_open_houses
), ok AS (
  SELECT provider_id, mlnumber AS property_id, count(*) AS events FROM e
  WHERE coalesce(
      CASE WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(fromdate, '%Y-%m-%d')
           WHEN regexp_full_match(fromdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(fromdate, '%m/%d/%Y')
           WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}T00:00:00') THEN try_strptime(fromdate, '%Y-%m-%dT%H:%M:%S') END
      IS NOT NULL, false)
    AND coalesce(length(trim(fromtime)) > 0, false) AND coalesce(length(trim(totime)) > 0, false)
  GROUP BY ALL
)
SELECT l.provider_id, l.property_id, coalesce(events, 0) AS events FROM l LEFT JOIN ok USING (provider_id, property_id)
