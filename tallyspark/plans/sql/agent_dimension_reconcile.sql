WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, fetch_id, page_no ORDER BY landed_at, body) AS rn
    FROM feed_landings WHERE feed_class = 'xml' AND entity = 'agent') WHERE rn = 1
), rows AS (SELECT provider_id, unnest(regexp_extract_all(body, '(?s)<DATA>(.*?)</DATA>', 1)) AS raw FROM pages),
f AS (
  SELECT provider_id, list_transform(string_split(regexp_replace(raw, '^\t|\t$', '', 'g'), chr(9)),
      lambda x: replace(replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#9;', chr(9)), '&amp;', '&')) AS f
  FROM rows
), feed AS (
  SELECT DISTINCT provider_id, coalesce(f[1], '') AS agent_name, coalesce(f[2], '') AS agent_email, coalesce(f[3], '') AS agent_phone,
    coalesce(f[4], '') AS agent_license, coalesce(f[5], '') AS office_name FROM f WHERE len(f) >= 5
), dim AS (
  SELECT DISTINCT provider_id, coalesce(memberfullname, ''), coalesce(memberemail, ''), coalesce(memberpreferredphone, ''),
    coalesce(memberstatelicense, ''), coalesce(officename, '') FROM agent_roster WHERE is_active
)
SELECT *, 'missing' AS side FROM (SELECT * FROM feed EXCEPT SELECT * FROM dim)
UNION ALL
SELECT *, 'surplus' FROM (SELECT * FROM dim EXCEPT SELECT * FROM feed)
