WITH l AS (SELECT DISTINCT provider_id, property_id FROM mls_properties),
ph AS (
  SELECT provider_id, property_id, count(*) AS photo_rows,
         count(DISTINCT (photo_seq, media_url)) FILTER (WHERE media_url IS NOT NULL) AS photos
  FROM mls_photos GROUP BY ALL
)
SELECT l.provider_id, l.property_id, coalesce(photo_rows, 0) AS photo_rows, coalesce(photos, 0) AS photos
FROM l LEFT JOIN ph USING (provider_id, property_id)
