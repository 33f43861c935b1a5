WITH m AS (SELECT DISTINCT property_id AS listing_id FROM stage_tracking WHERE is_app_primary = false),
src0 AS (SELECT DISTINCT * FROM mls_open_houses),
tt AS (
  SELECT *, trim(fromtime) AS a, trim(totime) AS b FROM src0
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(x, '\d{1,2}:\d{2}') AND CAST(split_part(x, ':', 1) AS INT) BETWEEN 0 AND 23
              AND CAST(split_part(x, ':', 2) AS INT) <= 59
         THEN {'h': CASE WHEN CAST(split_part(x, ':', 1) AS INT) % 12 = 0 THEN 12 ELSE CAST(split_part(x, ':', 1) AS INT) % 12 END,
               'm': split_part(x, ':', 2), 's': CASE WHEN CAST(split_part(x, ':', 1) AS INT) < 12 THEN 'AM' ELSE 'PM' END}
         WHEN regexp_full_match(x, '(\d{1,2}):(\d{2})\s*([AaPp][Mm])')
              AND CAST(regexp_extract(x, '^(\d{1,2})', 1) AS INT) BETWEEN 1 AND 12
              AND CAST(regexp_extract(x, ':(\d{2})', 1) AS INT) <= 59
         THEN {'h': CAST(regexp_extract(x, '^(\d{1,2})', 1) AS INT), 'm': regexp_extract(x, ':(\d{2})', 1),
               's': upper(regexp_extract(x, '([AaPp][Mm])$', 1))} END AS v
  FROM (SELECT *, row_number() OVER () AS rid FROM tt), LATERAL (SELECT unnest([a, b]) AS x, unnest([1, 2]) AS pos)
), j AS (
  SELECT rid, any_value(mlnumber) AS listing_id, any_value(fromdate) AS fromdate, any_value(a) AS a, any_value(b) AS b,
         max(v) FILTER (WHERE pos = 1) AS s, max(v) FILTER (WHERE pos = 2) AS e
  FROM parsed GROUP BY rid
), src AS (
  SELECT listing_id,
    CAST(CASE WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(fromdate, '%Y-%m-%d')
         WHEN regexp_full_match(fromdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(fromdate, '%m/%d/%Y')
         WHEN regexp_full_match(fromdate, '\d{4}-\d{2}-\d{2}T00:00:00') THEN try_strptime(fromdate, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS d,
    CASE WHEN a IS NULL OR b IS NULL OR a = '' OR b = '' OR a = '00:00' OR b = '00:00' OR s IS NULL OR e IS NULL THEN NULL
         WHEN s.s = e.s THEN s.h || ':' || s.m || '-' || e.h || ':' || e.m || e.s
         ELSE s.h || ':' || s.m || s.s || '-' || e.h || ':' || e.m || e.s END AS label
  FROM j WHERE listing_id NOT IN (SELECT listing_id FROM m)
), docs AS (
  SELECT currentListing.vendorMlsId AS listing_id, openHouse,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), tgt AS (
  SELECT listing_id, CAST(make_timestamp(e.timestamp * 1000) - INTERVAL 8 HOUR AS DATE) AS d, e.time AS label
  FROM (SELECT listing_id, unnest(openHouse) AS e FROM docs WHERE rn = 1 AND listing_id NOT IN (SELECT listing_id FROM m))
), sn AS (SELECT listing_id, count(*) AS n, bool_or(label IS NULL) AS fault FROM src GROUP BY 1),
tn AS (SELECT listing_id, count(*) AS n FROM tgt GROUP BY 1),
sm AS (SELECT listing_id, d, lower(label) AS l, count(*) AS c FROM src GROUP BY ALL),
tm AS (SELECT listing_id, d, lower(label) AS l, count(*) AS c FROM tgt GROUP BY ALL),
differ AS (
  SELECT DISTINCT coalesce(sm.listing_id, tm.listing_id) AS listing_id FROM sm FULL OUTER JOIN tm
    ON sm.listing_id = tm.listing_id AND sm.d IS NOT DISTINCT FROM tm.d AND sm.l IS NOT DISTINCT FROM tm.l
  WHERE coalesce(sm.c, 0) <> coalesce(tm.c, 0)
)
SELECT coalesce(sn.listing_id, tn.listing_id) AS listing_id, coalesce(sn.n, 0) AS source_events, coalesce(tn.n, 0) AS target_events,
  CASE WHEN coalesce(tn.n, 0) = 0 THEN 'missing_listing' WHEN coalesce(sn.n, 0) = 0 THEN 'surplus_listing'
       WHEN sn.fault THEN 'source_fault' WHEN sn.n > tn.n THEN 'missing_events' WHEN sn.n < tn.n THEN 'surplus_events'
       WHEN coalesce(sn.listing_id, tn.listing_id) IN (SELECT listing_id FROM differ) THEN 'wrong_events' ELSE 'match' END AS status
FROM sn FULL OUTER JOIN tn ON sn.listing_id = tn.listing_id
