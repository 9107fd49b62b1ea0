WITH kri_values AS (
    SELECT * EXCLUDE (kri), upper(kri) AS kri_id
    FROM affiliate_kris UNPIVOT INCLUDE NULLS (value FOR kri IN (COLUMNS('^kri_')))
)
SELECT * EXCLUDE (ungraded_count) FROM {pooled_scores_of_values}
