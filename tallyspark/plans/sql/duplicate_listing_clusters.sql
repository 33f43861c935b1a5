WITH RECURSIVE rows AS (
  SELECT mlsid, trim(regexp_replace(lower(listingaddress), '\s+', ' ', 'g')) AS addr, substr(trim(zipcode), 1, 5) AS z,
         is_duplicated, primary_listing_id
  FROM fact_listings
), nodes AS (SELECT DISTINCT mlsid FROM rows),
e AS (
  SELECT a.mlsid AS s, b.mlsid AS d FROM rows a JOIN rows b ON a.addr = b.addr AND a.z = b.z
  WHERE a.addr IS NOT NULL AND a.addr <> '' AND a.z IS NOT NULL
  UNION
  SELECT mlsid, primary_listing_id FROM rows
  WHERE coalesce(is_duplicated, false) AND length(regexp_replace(primary_listing_id, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) > 0
    AND primary_listing_id IN (SELECT mlsid FROM nodes)
), und AS (SELECT s, d FROM e UNION SELECT d, s FROM e),
reach(n, r) AS (
  SELECT mlsid, mlsid FROM nodes
  UNION
  SELECT reach.n, und.d FROM reach JOIN und ON und.s = reach.r
), comp AS (SELECT n AS mlsid, min(r) AS cluster_id FROM reach GROUP BY n)
SELECT mlsid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp
