SELECT provider_id, property_id, photo_seq, media_url, modified_at FROM mls_photos ph
WHERE EXISTS (SELECT 1 FROM mls_properties p WHERE p.provider_id = ph.provider_id AND p.property_id = ph.property_id)
