WITH s AS (
  SELECT property_id AS listing_id, count(DISTINCT (photo_seq, media_url)) AS s FROM mls_photos
  WHERE media_url IS NOT NULL GROUP BY 1
), d AS (
  SELECT currentListing.vendorMlsId AS listing_id, coalesce(len(assets), 0) AS t,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), t AS (SELECT listing_id, t FROM d WHERE rn = 1)
SELECT coalesce(s.listing_id, t.listing_id) AS listing_id, coalesce(s.s, 0) AS source_count, t.t AS target_count,
  CASE WHEN t.t IS NULL THEN 'missing_key' WHEN s.s IS NULL AND t.t > 0 THEN 'surplus_key'
       WHEN coalesce(s.s, 0) = t.t THEN 'match' WHEN t.t < coalesce(s.s, 0) THEN 'too_low' ELSE 'too_high' END AS status
FROM s FULL OUTER JOIN t ON s.listing_id = t.listing_id
