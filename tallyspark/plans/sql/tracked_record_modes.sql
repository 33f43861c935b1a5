SELECT property_id,
  mapper_timestamp IS NOT NULL OR basic_filter_timestamp IS NOT NULL OR normalizer_timestamp IS NOT NULL
    OR mark_filter_timestamp IS NOT NULL OR enrichment_timestamp IS NOT NULL OR duplicate_cleaner_timestamp IS NOT NULL AS any_stage,
  coalesce(is_app_primary, false) AS "primary", coalesce(NOT is_app_primary, false) AS non_primary,
  NOT coalesce(is_app_primary, false) AS non_primary_or_null
FROM stage_tracking
