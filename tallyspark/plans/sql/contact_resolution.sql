WITH inl AS (
  SELECT provider_id, mlsid, agentfullname AS agent_name, agentemail AS agent_email, agentpreferredphone AS agent_phone,
         agentstatelicense AS agent_license, officename AS office_name, officephone AS office_phone
  FROM fact_listings WHERE provider_id IN (1, 2)
), joined AS (
  SELECT f.provider_id, f.mlsid, a.memberfullname, a.memberemail, a.memberpreferredphone, a.memberstatelicense,
         o.officename, o.officephone
  FROM fact_listings f
  JOIN agent_roster a ON a.is_active AND a.provider_id = f.provider_id AND a.memberkeynumeric = f.agentkeynumeric
  JOIN agent_roster o ON o.is_active AND o.provider_id = f.provider_id AND o.officekeynumeric = f.officekeynumeric
  WHERE f.provider_id NOT IN (1, 2)
), u AS (SELECT * FROM inl UNION ALL SELECT * FROM joined)
SELECT DISTINCT provider_id, mlsid, agent_name, coalesce(agent_email, '') AS agent_email, coalesce(agent_phone, '') AS agent_phone,
       agent_license, coalesce(office_name, '') AS office_name, coalesce(office_phone, '') AS office_phone
FROM u
