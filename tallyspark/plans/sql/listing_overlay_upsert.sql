WITH base AS (
  SELECT provider_id, property_id, arg_max(listing_status, (last_update_date, listing_status)) AS listing_status,
         arg_max(listing_price, (last_update_date, listing_status)) AS listing_price
  FROM mls_properties GROUP BY ALL
), raw AS (
  SELECT provider_id, landed_at, body, CAST(json_extract(body, '$.data') AS MAP(VARCHAR, VARCHAR)) AS m
  FROM feed_landings WHERE feed_class = 'raw' AND entity = 'property' AND json_valid(body)
    AND json_type(json_extract(body, '$.data')) = 'OBJECT'
), u AS (
  SELECT provider_id, landed_at, body,
    list_sort(list_filter(map_entries(m), lambda e: lower(e.key) = 'listingid'))[1].value AS property_id,
    list_sort(list_filter(map_entries(m), lambda e: lower(e.key) = 'status'))[1].value AS listing_status,
    TRY_CAST(list_sort(list_filter(map_entries(m), lambda e: lower(e.key) = 'listprice'))[1].value AS DECIMAL(18,2)) AS listing_price
  FROM raw
), lu AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider_id, property_id ORDER BY landed_at DESC, body) AS rn FROM u
                 WHERE property_id IS NOT NULL) WHERE rn = 1
)
SELECT provider_id, property_id, listing_status, listing_price, 'update' AS origin FROM lu
UNION ALL
SELECT b.provider_id, b.property_id, b.listing_status, b.listing_price, 'base' FROM base b
WHERE NOT EXISTS (SELECT 1 FROM lu WHERE lu.provider_id = b.provider_id AND lu.property_id = b.property_id)
