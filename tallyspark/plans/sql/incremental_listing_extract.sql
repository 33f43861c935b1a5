WITH p AS (SELECT * FROM mls_properties),
upd AS (SELECT * FROM p WHERE mls_update_date > TIMESTAMP '2026-06-24 00:00:00' AND mls_update_date <= TIMESTAMP '2026-07-01 00:00:00'),
mis AS (SELECT * FROM p WHERE last_update_date > TIMESTAMP '2026-06-24 00:00:00' AND last_update_date <= TIMESTAMP '2026-07-01 00:00:00'
          AND mls_update_date <= TIMESTAMP '2026-06-24 00:00:00'),
nw AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, property_id
                               ORDER BY last_update_date DESC NULLS LAST, mls_update_date DESC NULLS LAST, listing_status DESC NULLS LAST) AS rn
  FROM upd
), mk AS (
  SELECT provider_id, property_id, CASE WHEN lower(trim(listing_status)) IN ('closed', 'sold', 'expired', 'withdrawn', 'canceled', 'delete', 'off market')
    THEN 'off_market' ELSE 'on_market' END AS flow
  FROM nw WHERE rn = 1 AND listing_status IS NOT NULL
), rows AS (
  SELECT DISTINCT 'updated' AS flow, provider_id, property_id FROM upd
  UNION SELECT DISTINCT 'missed', provider_id, property_id FROM mis
  UNION SELECT flow, provider_id, property_id FROM mk
), um AS (SELECT provider_id, max(mls_update_date) AS m FROM upd GROUP BY 1),
mm AS (SELECT provider_id, max(last_update_date) AS m FROM mis GROUP BY 1)
SELECT r.flow, r.provider_id, r.property_id,
  coalesce(CASE WHEN r.flow = 'missed' THEN mm.m ELSE um.m END, TIMESTAMP '2026-06-24 00:00:00') AS next_mark
FROM rows r LEFT JOIN um USING (provider_id) LEFT JOIN mm USING (provider_id)
