SELECT _id AS doc_id,
  coalesce(description, '') || chr(10) || chr(10) || 'Listing provided courtesy of '
  || coalesce(list_filter(expertsInfo, lambda e: e.type = 'listing-agent')[1].agentName, '') || ', '
  || coalesce(list_filter(expertsInfo, lambda e: e.type = 'listing-agent')[1].officeName, '')
  || chr(10) || chr(10) || 'Property Information ©'
  || coalesce(CAST(year(make_timestamp(currentListing.listDate * 1000)) AS VARCHAR), '') || ' '
  || coalesce(currentListing.mlsVendorType, '') || ', Inc. All Rights reserved' AS expected
FROM serving_listings
