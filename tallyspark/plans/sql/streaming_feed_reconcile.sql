WITH c AS (SELECT DISTINCT provider_id, property_id, mls_update_date FROM mls_properties WHERE mls_update_date IS NOT NULL)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM fact_listings f WHERE f.provider_id = c.provider_id AND f.mlsid = c.property_id
    AND f.modificationtimestamp >= c.mls_update_date AND f.modificationtimestamp <= c.mls_update_date + INTERVAL 6 HOUR)
