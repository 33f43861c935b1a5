WITH s AS (
  SELECT property_id AS listing_id, count(DISTINCT (photo_seq, media_url)) AS s FROM mls_photos
  WHERE media_url IS NOT NULL GROUP BY 1
), d AS (
  SELECT currentListing.vendorMlsId AS listing_id, coalesce(len(assets), 0) AS t,
         row_number() OVER (PARTITION BY currentListing.vendorMlsId ORDER BY updatedAt DESC, _id) AS rn
  FROM serving_listings WHERE currentListing.vendorMlsId IS NOT NULL
), t AS (SELECT listing_id, t FROM d WHERE rn = 1),
k AS (
  SELECT s.listing_id, s.s, coalesce(t.t, 0) AS t FROM s LEFT JOIN t USING (listing_id)
  UNION ALL
  SELECT t.listing_id, NULL, t.t FROM t WHERE t.t > 0 AND t.listing_id NOT IN (SELECT listing_id FROM s)
), c AS (
  SELECT listing_id, s, t,
    CASE WHEN s IS NULL THEN 'surplus_key' WHEN t = s AND s > 0 THEN 'match' WHEN t = 0 THEN 'zero_target'
         WHEN t < 3 AND s > 2 THEN 'placeholder' WHEN t > s THEN 'surplus' ELSE 'missing' END AS class
  FROM k
)
SELECT listing_id, s AS source_count, t AS target_count, class, coalesce(class <> 'match' AND s < 3, false) AS low_source FROM c
