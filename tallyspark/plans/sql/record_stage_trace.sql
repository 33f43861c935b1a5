WITH raw AS (
  SELECT unnest(map_values(map_from_entries(list_filter(map_entries(CAST(json_extract(body, '$.data') AS MAP(VARCHAR, VARCHAR))),
                                                      lambda e: lower(e.key) = 'listingid')))) AS listing_id
  FROM feed_landings WHERE feed_class = 'raw' AND entity = 'property' AND json_valid(body)
    AND json_type(json_extract(body, '$.data')) = 'OBJECT'
), t AS (
  SELECT property_id AS listing_id, 0 AS s FROM mls_properties
  UNION ALL SELECT listing_id, 1 FROM raw
  UNION ALL SELECT property_id, 2 FROM stage_tracking
  UNION ALL SELECT mlsid, 3 FROM fact_listings
  UNION ALL SELECT currentListing.vendorMlsId, 4 FROM serving_listings
), g AS (
  SELECT listing_id, bool_or(s = 0) AS r0, bool_or(s = 1) AS r1, bool_or(s = 2) AS r2, bool_or(s = 3) AS r3, bool_or(s = 4) AS r4
  FROM t WHERE listing_id IS NOT NULL AND listing_id <> '' GROUP BY 1
)
SELECT listing_id, r0 AS in_replica, r1 AS in_raw, r2 AS in_tracking, r3 AS in_warehouse, r4 AS in_serving,
  CASE WHEN r0 AND NOT r1 THEN 'raw' WHEN (r0 OR r1) AND NOT r2 THEN 'tracking' WHEN (r0 OR r1 OR r2) AND NOT r3 THEN 'warehouse'
       WHEN (r0 OR r1 OR r2 OR r3) AND NOT r4 THEN 'serving' END AS first_lost
FROM g
