WITH b AS (SELECT DISTINCT provider_id, property_id, listing_agent_id, office_name FROM mls_properties),
ag AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, memberkeynumeric ORDER BY modificationtimestamp, memberkeynumeric) AS rn
  FROM agent_roster
), of AS (
  SELECT *, lower(trim(officename)) AS ok,
         row_number() OVER (PARTITION BY provider_id, lower(trim(officename)) ORDER BY modificationtimestamp, memberkeynumeric) AS rn
  FROM agent_roster WHERE officename IS NOT NULL
)
SELECT b.provider_id, b.property_id, b.listing_agent_id, b.office_name,
       ag.memberfullname AS agent_name,
       CASE WHEN trim(ag.memberemail) <> '' THEN ag.memberemail END AS agent_email,
       coalesce(CASE WHEN trim(ag.memberpreferredphone) <> '' THEN ag.memberpreferredphone END,
                CASE WHEN trim(ag.membercellphone) <> '' THEN ag.membercellphone END) AS agent_phone,
       CASE WHEN trim(of.officephone) <> '' THEN of.officephone END AS office_phone
FROM b
LEFT JOIN ag ON ag.rn = 1 AND ag.provider_id = b.provider_id AND trim(b.listing_agent_id) <> ''
           AND ag.memberkeynumeric = trim(b.listing_agent_id)
LEFT JOIN of ON of.rn = 1 AND of.provider_id = b.provider_id AND of.ok = lower(trim(b.office_name))
