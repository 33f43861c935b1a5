WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class IN ('json', 'xml') AND entity = 'listing') WHERE rn = 1
), jgood AS (
  SELECT * FROM pages WHERE CASE WHEN feed_class = 'json' AND json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.value')) = 'ARRAY'
         AND NOT list_contains(json_keys(body), 'Message') ELSE false END
), jel AS (
  SELECT provider_id, fetch_id, page_no, unnest(range(CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT))) AS pos, body FROM jgood
), je AS (SELECT *, json_extract(body, '$.value[' || pos || ']') AS e FROM jel),
jr AS (
  SELECT provider_id, fetch_id, page_no, pos, true AS is_json, json_extract_string(e, '$.ListingId') AS listing_id,
    json_extract_string(e, '$.StandardStatus') AS status, json_extract_string(e, '$.StateOrProvince') AS state,
    TRY_CAST(json_extract_string(e, '$.ListPrice') AS DECIMAL(18,2)) AS price,
    TRY_CAST(json_extract_string(e, '$.LotSizeSquareFeet') AS BIGINT) AS lot_size, TRY_CAST(json_extract_string(e, '$.LivingArea') AS BIGINT) AS living_area,
    json_extract_string(e, '$.PostalCode') AS zip, json_extract_string(e, '$.UnparsedAddress') AS address,
    json_extract_string(e, '$.HouseType') AS house_type,
    TRY_CAST(regexp_extract(json_extract_string(e, '$.ModificationTimestamp'), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS modified,
    coalesce(CAST(CASE WHEN json_type(json_extract(e, '$.Media')) = 'ARRAY' THEN json_array_length(json_extract(e, '$.Media')) END AS BIGINT),
             TRY_CAST(json_extract_string(e, '$.PhotosCount') AS BIGINT), 0) AS photos,
    coalesce(nullif(json_extract_string(e, '$.ListingAgentKeyNumeric'), ''), nullif(json_extract_string(e, '$.ListAgentKeyNumeric'), '')) AS agent
  FROM je
), xgood AS (
  SELECT provider_id, fetch_id, page_no,
    list_transform(string_split(regexp_replace(regexp_extract(body, '(?s)<COLUMNS>(.*?)</COLUMNS>', 1), '^\t|\t$', '', 'g'), chr(9)),
      lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#9;', chr(9)), '&amp;', '&')) AS cols,
    regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1) AS data
  FROM pages WHERE feed_class = 'xml' AND coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') = '0'
), xrows AS (SELECT provider_id, fetch_id, page_no, cols, unnest(data) AS raw, unnest(range(len(data))) AS pos FROM xgood),
xf AS (
  SELECT *, list_transform(string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)),
      lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#9;', chr(9)), '&amp;', '&')) AS f
  FROM xrows
), xm AS (SELECT *, map_from_entries(list_transform(range(1, len(cols) + 1), lambda i: {'k': cols[i], 'v': f[i]})) AS m FROM xf WHERE len(f) >= len(cols)),
xr AS (
  SELECT provider_id, fetch_id, page_no, pos, false AS is_json, m['ListingID'] AS listing_id, m['Status'] AS status, m['State'] AS state,
    TRY_CAST(m['ListPrice'] AS DECIMAL(18,2)) AS price, TRY_CAST(m['LotSize'] AS BIGINT) AS lot_size,
    CASE WHEN len(cols) = 16 THEN
      CASE WHEN list_bool_and(list_transform([m['Unit1Area'], m['Unit2Area'], m['Unit3Area'], m['Unit4Area']],
                                             lambda x: coalesce(trim(x) = '', true) OR TRY_CAST(trim(x) AS BIGINT) IS NOT NULL))
           THEN list_sum(list_transform([m['Unit1Area'], m['Unit2Area'], m['Unit3Area'], m['Unit4Area']],
                                        lambda x: coalesce(TRY_CAST(trim(x) AS BIGINT), 0))) END
    ELSE TRY_CAST(trim(m['LivingArea']) AS BIGINT) END AS living_area,
    nullif(m['Zip'], '') AS zip, nullif(m['Address'], '') AS address, m['PropertyType'] AS house_type,
    TRY_CAST(regexp_extract(m['Modified'], '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})', 1) AS TIMESTAMP) AS modified,
    coalesce(TRY_CAST(trim(m['PhotoCount']) AS BIGINT), 0) AS photos, nullif(m['AgentKey'], '') AS agent
  FROM xm
), src AS (
  SELECT provider_id, listing_id, photos, agent FROM (SELECT * FROM jr UNION ALL SELECT * FROM xr)
  WHERE modified > TIMESTAMP '2026-06-30 00:00:00' AND modified < TIMESTAMP '2026-06-30 23:50:00'
    AND coalesce(status NOT IN ('Withdrawn', 'Canceled', 'Closed', 'Expired', 'Delete'), true) AND state = 'CA'
    AND price IS NOT NULL AND lot_size IS NOT NULL AND living_area IS NOT NULL AND zip IS NOT NULL AND address IS NOT NULL
    AND coalesce(house_type <> 'UNSUPPORTED', true) AND listing_id IS NOT NULL
    AND (NOT is_json OR (NOT contains(listing_id, 'C') AND NOT contains(listing_id, 'R')))
  QUALIFY row_number() OVER (PARTITION BY provider_id, listing_id ORDER BY fetch_id, page_no, pos) = 1
), tgt AS (
  SELECT DISTINCT provider_id, mlsid AS listing_id, listingkeynumeric AS k FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
    AND modificationtimestamp > TIMESTAMP '2026-06-30 00:00:00' AND modificationtimestamp < TIMESTAMP '2026-06-30 23:50:00'
), event_pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn FROM open_house_pages) WHERE rn = 1
), event_jgood AS (
  SELECT * FROM event_pages WHERE CASE WHEN feed_class = 'json' AND json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.value')) = 'ARRAY'
         AND NOT list_contains(json_keys(body), 'Message') ELSE false END
), event_je AS (
  SELECT provider_id, fetch_id, page_no, pos, json_extract(body, '$.value[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(json_extract(body, '$.value')) AS BIGINT))) AS pos FROM event_jgood)
), event_xgood AS (
  SELECT *, string_split(regexp_replace(regexp_extract(body, '(?s)<COLUMNS>(.*?)</COLUMNS>', 1), '^\t|\t$', '', 'g'), chr(9)) AS cols,
    regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1) AS data
  FROM event_pages WHERE feed_class = 'xml' AND coalesce(regexp_extract(body, '<RETS[^>]*\sReplyCode="([^"]*)"', 1), '') = '0'
), event_xf AS (
  SELECT *, string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)) AS f
  FROM (SELECT provider_id, fetch_id, page_no, cols, unnest(data) AS raw, unnest(range(len(data))) AS pos FROM event_xgood)
), event_texts AS (
  SELECT provider_id, fetch_id, page_no, pos,
    coalesce(nullif(json_extract_string(e, '$.OpenHouseKey'), ''), nullif(json_extract_string(e, '$.EventRid'), '')) AS k,
    coalesce(nullif(json_extract_string(e, '$.ListingId'), ''), nullif(json_extract_string(e, '$.ListingRid'), '')) AS l,
    coalesce(nullif(json_extract_string(e, '$.StartTime'), ''), nullif(json_extract_string(e, '$.OpensAt'), '')) AS s,
    coalesce(nullif(json_extract_string(e, '$.EndTime'), ''), nullif(json_extract_string(e, '$.ClosesAt'), '')) AS t
  FROM event_je
  UNION ALL
  SELECT provider_id, fetch_id, page_no, pos,
    nullif(f[coalesce(list_position(cols, 'OpenHouseKey'), list_position(cols, 'EventRid'))], ''),
    nullif(f[coalesce(list_position(cols, 'ListingId'), list_position(cols, 'ListingRid'))], ''),
    nullif(f[coalesce(list_position(cols, 'StartTime'), list_position(cols, 'OpensAt'))], ''),
    nullif(f[coalesce(list_position(cols, 'EndTime'), list_position(cols, 'ClosesAt'))], '')
  FROM event_xf WHERE len(f) >= len(cols)
), event_feed AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, event_key ORDER BY fetch_id DESC, page_no DESC, pos DESC) AS rn
  FROM (SELECT provider_id, fetch_id, page_no, pos, TRY_CAST(k AS BIGINT) AS event_key, l AS listing_id,
          TRY_CAST(s AS TIMESTAMP) AS starts, TRY_CAST(t AS TIMESTAMP) AS ends FROM event_texts)
  WHERE event_key IS NOT NULL
), events AS (
  SELECT e.provider_id, e.listing_id, count(*) AS sent,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_open_houses d WHERE d.provider_id = e.provider_id AND d.openhousekey = e.event_key
      AND d.openhousestarttime IS NOT DISTINCT FROM e.starts AND d.openhouseendtime IS NOT DISTINCT FROM e.ends)) AS arrived
  FROM event_feed e WHERE rn = 1 GROUP BY ALL
), content AS (
  SELECT s.provider_id, s.listing_id, s.photos AS feed_photos,
    (SELECT count(DISTINCT mediaurl) FROM dim_photos p WHERE p.provider_id = s.provider_id AND p.resourcerecordkey = t.k) AS warehouse_photos,
    CASE WHEN s.agent IS NOT NULL THEN EXISTS (SELECT 1 FROM agent_roster a
      WHERE a.is_active AND a.provider_id = s.provider_id AND a.memberkeynumeric = s.agent) END AS agent_known,
    coalesce(e.sent, 0) AS feed_events, coalesce(e.arrived, 0) AS warehouse_events
  FROM src s JOIN tgt t USING (provider_id, listing_id) LEFT JOIN events e USING (provider_id, listing_id)
)
SELECT *, feed_photos = warehouse_photos AND feed_events = warehouse_events AND coalesce(agent_known, true) AS aligned FROM content
