WITH e AS (
  SELECT provider_id, mlnumber AS listing_id,
    CAST(CASE WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(fromdate, '%Y-%m-%d')
         WHEN regexp_full_match(fromdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(fromdate, '%m/%d/%Y')
         WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}T00:00:00') THEN try_strptime(fromdate, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS d,
    fromtime AS f, totime AS t
  FROM mls_open_houses
), u AS (SELECT DISTINCT provider_id, listing_id, d, f, t FROM e),
o AS (
  SELECT provider_id, listing_id,
    list({'date': d, 'from_time': f, 'to_time': t} ORDER BY d ASC NULLS FIRST, f ASC NULLS FIRST, t ASC NULLS FIRST) AS events
  FROM u GROUP BY ALL
), n AS (SELECT provider_id, listing_id, count(*) AS n FROM e GROUP BY ALL)
SELECT o.provider_id, o.listing_id, o.events, n.n - len(o.events) AS repeats FROM o JOIN n USING (provider_id, listing_id)
