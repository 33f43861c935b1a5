WITH pub AS (
  SELECT * FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
), s AS (SELECT * FROM pub WHERE mlsid IN (SELECT mlsid FROM pub GROUP BY mlsid HAVING count(*) = 1)),
d AS (
  SELECT currentListing.vendorMlsId AS listing_id, currentListing.listingStatus AS st,
         list_filter(expertsInfo, lambda e: e.type = 'listing-agent')[1] AS a,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), j AS (
  SELECT s.mlsid AS listing_id, unnest([
    {'field': 'status', 'e': s.house_status, 'a': d.st},
    {'field': 'agent_name', 'e': s.agentfullname, 'a': d.a.agentName},
    {'field': 'agent_email', 'e': s.agentemail, 'a': d.a.agentEmail},
    {'field': 'agent_phone', 'e': s.agentpreferredphone, 'a': d.a.agentPhone},
    {'field': 'agent_license', 'e': s.agentstatelicense, 'a': d.a.agentBRE},
    {'field': 'office_name', 'e': s.officename, 'a': d.a.officeName}]) AS x
  FROM s JOIN d ON d.rn = 1 AND d.listing_id = s.mlsid
)
SELECT listing_id, x.field, x.e AS expected, x.a AS actual FROM j
WHERE coalesce(lower(trim(x.e)), '') <> coalesce(lower(trim(x.a)), '')
