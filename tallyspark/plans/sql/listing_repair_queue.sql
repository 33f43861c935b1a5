WITH found_keys AS (
WITH s AS (
  SELECT mlsid AS listing_id, count(*) AS n FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
  GROUP BY 1
), ta AS (
  SELECT currentListing.vendorMlsId AS listing_id FROM serving_listings
  WHERE coalesce(currentListing.listingStatus IN ('ACTIVE', 'PENDING'), false) AND coalesce(toIndex, false) AND coalesce(NOT toDelete, false)
), t AS (
  SELECT listing_id, count(*) AS n FROM ta
  WHERE listing_id IS NOT NULL AND length(regexp_replace(listing_id, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0
  GROUP BY 1
), m AS (SELECT DISTINCT property_id AS listing_id FROM stage_tracking WHERE is_app_primary = false)
SELECT coalesce(s.listing_id, t.listing_id) AS listing_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
  CASE WHEN s.n IS NOT NULL AND t.n IS NOT NULL THEN 'matched'
       WHEN s.n IS NOT NULL AND s.listing_id IN (SELECT listing_id FROM m) THEN 'masked'
       WHEN s.n IS NOT NULL THEN 'missing' ELSE 'surplus' END AS status
FROM s FULL OUTER JOIN t ON s.listing_id = t.listing_id
UNION ALL
SELECT NULL, 0, count(*), 'empty_key' FROM ta
WHERE listing_id IS NULL OR length(regexp_replace(listing_id, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) = 0
HAVING count(*) > 0
), found_fields AS (
WITH pub AS (
  SELECT * FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
), s AS (SELECT * FROM pub WHERE mlsid IN (SELECT mlsid FROM pub GROUP BY mlsid HAVING count(*) = 1)),
d AS (
  SELECT currentListing.vendorMlsId AS listing_id, currentListing.listingStatus AS st,
         list_filter(expertsInfo, lambda e: e.type = 'listing-agent')[1] AS a,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), j AS (
  SELECT s.mlsid AS listing_id, unnest([
    {'field': 'status', 'e': s.house_status, 'a': d.st},
    {'field': 'agent_name', 'e': s.agentfullname, 'a': d.a.agentName},
    {'field': 'agent_email', 'e': s.agentemail, 'a': d.a.agentEmail},
    {'field': 'agent_phone', 'e': s.agentpreferredphone, 'a': d.a.agentPhone},
    {'field': 'agent_license', 'e': s.agentstatelicense, 'a': d.a.agentBRE},
    {'field': 'office_name', 'e': s.officename, 'a': d.a.officeName}]) AS x
  FROM s JOIN d ON d.rn = 1 AND d.listing_id = s.mlsid
)
SELECT listing_id, x.field, x.e AS expected, x.a AS actual FROM j
WHERE coalesce(lower(trim(x.e)), '') <> coalesce(lower(trim(x.a)), '')
), found_photos AS (
SELECT coalesce(s.id, t.id) AS listing_id, coalesce(s.n, 0) AS source_count, t.n AS target_count,
  CASE WHEN t.id IS NULL THEN 'missing_key' WHEN coalesce(s.n, 0) = 0 AND t.n > 0 THEN 'surplus_key'
       WHEN coalesce(s.n, 0) = t.n THEN 'match' WHEN t.n < coalesce(s.n, 0) THEN 'too_low' ELSE 'too_high' END AS status
FROM (
  SELECT mlsid AS id, count(DISTINCT p.mediaurl) AS n
  FROM (SELECT DISTINCT provider_id, listingkeynumeric, mlsid FROM fact_listings
        WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)) l
  LEFT JOIN dim_photos p ON p.provider_id = l.provider_id AND p.resourcerecordkey = l.listingkeynumeric
    AND p.mediastatus = 'Valid' AND p.publish_status = 200
  GROUP BY 1) s
FULL OUTER JOIN (
  SELECT currentListing.vendorMlsId AS id, coalesce(len(assets), 0) AS n FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING') AND toIndex AND NOT toDelete AND currentListing.vendorMlsId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) = 1) t ON s.id = t.id
), found_events AS (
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
), faults AS (
  SELECT listing_id, CASE WHEN field = 'status' THEN 'status' ELSE 'contact' END AS fault FROM found_fields
  UNION SELECT listing_id, 'photos' FROM found_photos WHERE status IN ('too_low', 'too_high', 'surplus_key')
  UNION SELECT listing_id, 'events' FROM found_events WHERE status NOT IN ('match', 'source_fault')
)
SELECT k.listing_id, list_sort(list(f.fault)) AS faults, 'refresh' AS action
FROM found_keys k JOIN faults f ON f.listing_id = k.listing_id WHERE k.status = 'matched' GROUP BY 1
UNION ALL
SELECT listing_id, [status], CASE status WHEN 'missing' THEN 'publish' ELSE 'remove' END FROM found_keys WHERE status IN ('missing', 'surplus')
