SELECT _id AS doc_id,
  CAST(make_timestamp(createdAt * 1000000) - INTERVAL 8 HOUR AS DATE) AS created_date,
  CAST(make_timestamp(currentListing.listDate * 1000) - INTERVAL 8 HOUR AS DATE) AS listed_date,
  CAST(make_timestamp(updatedAt * 1000) - INTERVAL 8 HOUR AS DATE) AS updated_date,
  epoch_ms(CAST(CAST(make_timestamp(createdAt * 1000000) AS DATE) AS TIMESTAMP)) AS created_midnight_ms
FROM serving_listings
