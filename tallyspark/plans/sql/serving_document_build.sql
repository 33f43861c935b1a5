WITH listing AS (
  SELECT DISTINCT provider_id, mlsid, listingkeynumeric AS k, house_status, listingprice, listingaddress, zipcode, county, publicremarks,
    agentfullname, agentemail, agentpreferredphone, agentstatelicense, officename
  FROM fact_listings
  WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
), photo AS (
  SELECT provider_id, resourcerecordkey AS k, list(DISTINCT mediaurl ORDER BY mediaurl) AS urls FROM dim_photos
  WHERE mediastatus = 'Valid' AND publish_status = 200 AND mediaurl IS NOT NULL GROUP BY ALL
), times AS (
  SELECT DISTINCT provider_id, listingkeynumeric AS k, openhousestarttime AS s, openhouseendtime AS e FROM dim_open_houses
  WHERE openhousedate IS NOT NULL AND openhousestarttime IS NOT NULL AND openhouseendtime IS NOT NULL
), event AS (
  SELECT provider_id, k, list({'timestamp': epoch_ms(s + INTERVAL 8 HOUR), 'time':
      CASE WHEN strftime(s, '%H:%M') = '00:00' OR strftime(e, '%H:%M') = '00:00' THEN NULL
           ELSE strftime(s, '%-I:%M') || CASE WHEN strftime(s, '%p') = strftime(e, '%p') THEN '' ELSE strftime(s, '%p') END
                || '-' || strftime(e, '%-I:%M%p') END} ORDER BY s, e) AS shown
  FROM times GROUP BY ALL
)
SELECT provider_id, mlsid AS listing_id, upper(house_status) AS status, listingprice AS price, listingaddress AS address,
  left(trim(zipcode), 5) AS zip_code, county, publicremarks AS description, coalesce(urls, []) AS photos, coalesce(shown, []) AS open_houses,
  [{'type': 'listing-agent', 'agent_name': agentfullname, 'agent_email': agentemail, 'agent_phone': agentpreferredphone,
    'agent_license': agentstatelicense, 'office_name': officename}] AS experts
FROM listing LEFT JOIN photo USING (provider_id, k) LEFT JOIN event USING (provider_id, k)
