WITH p AS (SELECT property_id, max(mls_update_date) AS u FROM mls_properties GROUP BY 1),
t AS (SELECT t.*, p.u FROM stage_tracking t LEFT JOIN p USING (property_id)),
i AS (
  SELECT property_id, unnest([
    CASE WHEN mapper_timestamp IS NULL THEN 'null_mapper' END,
    CASE WHEN basic_filter_timestamp IS NULL THEN 'null_basic_filter' END,
    CASE WHEN normalizer_timestamp IS NULL THEN 'null_normalizer' END,
    CASE WHEN mark_filter_timestamp IS NULL THEN 'null_mark_filter' END,
    CASE WHEN coalesce(trim(normalizer_version), '') = '' THEN 'null_normalizer_version' END,
    CASE WHEN coalesce(trim(enrichment_version), '') = '' THEN 'null_enrichment_version' END,
    CASE WHEN coalesce(trim(basic_filter_version), '') = '' THEN 'null_basic_filter_version' END,
    CASE WHEN mapper_timestamp > basic_filter_timestamp THEN 'order_mapper_basic_filter' END,
    CASE WHEN basic_filter_timestamp > normalizer_timestamp THEN 'order_basic_filter_normalizer' END,
    CASE WHEN normalizer_timestamp > mark_filter_timestamp THEN 'order_normalizer_mark_filter' END,
    CASE WHEN last_update_date < epoch_ms(u) THEN 'stale_update' END]) AS issue
  FROM t
)
SELECT property_id, issue FROM i WHERE issue IS NOT NULL
