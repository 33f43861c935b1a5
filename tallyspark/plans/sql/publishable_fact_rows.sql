SELECT DISTINCT provider_id, mlsid, listingkeynumeric, agentkeynumeric
FROM fact_listings
WHERE coalesce(house_status IN ('Active', 'Pending'), false)
  AND coalesce(housetype <> 'UNSUPPORTED', false)
  AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
  AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)
