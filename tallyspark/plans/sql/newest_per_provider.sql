WITH k AS (
  SELECT provider_id, property_id, max(mls_update_date) AS updated FROM mls_properties
  WHERE mls_update_date IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY updated DESC, property_id) AS rank FROM k
)
SELECT provider_id, property_id, CAST(rank AS INTEGER) AS rank, updated FROM r WHERE rank <= 500
