SELECT coalesce(s.id, t.id) AS listing_id, coalesce(s.n, 0) AS source_count, t.n AS target_count,
  CASE WHEN t.id IS NULL THEN 'missing_key' WHEN coalesce(s.n, 0) = 0 AND t.n > 0 THEN 'surplus_key'
       WHEN coalesce(s.n, 0) = t.n THEN 'match' WHEN t.n < coalesce(s.n, 0) THEN 'too_low' ELSE 'too_high' END AS status
FROM (
  SELECT mlsid AS id, count(DISTINCT p.mediaurl) AS n
  FROM (SELECT DISTINCT provider_id, listingkeynumeric, mlsid FROM fact_listings
        WHERE coalesce(house_status IN ('Active', 'Pending'), false) AND coalesce(housetype <> 'UNSUPPORTED', false)
    AND coalesce(NOT is_duplicated, false) AND coalesce(NOT is_filter, false)
    AND zipcode IS NOT NULL AND coalesce(internetentirelistingdisplay, false)) l
  LEFT JOIN dim_photos p ON p.provider_id = l.provider_id AND p.resourcerecordkey = l.listingkeynumeric
    AND p.mediastatus = 'Valid' AND p.publish_status = 200
  GROUP BY 1) s
FULL OUTER JOIN (
  SELECT currentListing.vendorMlsId AS id, coalesce(len(assets), 0) AS n FROM serving_listings
  WHERE currentListing.listingStatus IN ('ACTIVE', 'PENDING') AND toIndex AND NOT toDelete AND currentListing.vendorMlsId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) = 1) t ON s.id = t.id
