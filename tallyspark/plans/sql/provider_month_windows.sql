WITH r AS (
  SELECT provider_id, min(mls_update_date) AS s, TIMESTAMP '2026-07-01 00:00:00' AS e FROM mls_properties GROUP BY provider_id
), m AS (
  SELECT provider_id, s, e, unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS m
  FROM r WHERE s < e
)
SELECT provider_id, greatest(m, s) AS window_start, least(m + INTERVAL 1 MONTH, e) AS window_end
FROM m WHERE greatest(m, s) < least(m + INTERVAL 1 MONTH, e)
