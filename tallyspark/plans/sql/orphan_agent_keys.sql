WITH refs AS (
  SELECT provider_id, trim(listing_agent_id) AS agent_key, property_id FROM mls_properties
  WHERE listing_agent_id IS NOT NULL AND trim(listing_agent_id) <> ''
), act AS (SELECT DISTINCT provider_id, trim(memberkeynumeric) AS agent_key FROM agent_roster WHERE is_active)
SELECT provider_id, agent_key, count(DISTINCT property_id) AS listings
FROM refs WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.provider_id = refs.provider_id AND act.agent_key = refs.agent_key)
GROUP BY ALL
