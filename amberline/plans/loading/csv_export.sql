SELECT * EXCLUDE (distinct_count) FROM (
    (WITH profiled AS {events_clean} SELECT 'events_clean' AS export_name, * FROM {figures_of_columns})
    UNION ALL (WITH profiled AS {kri_monthly} SELECT 'kri_monthly', * FROM {figures_of_columns})
    UNION ALL (WITH profiled AS {kri_long} SELECT 'kri_long', * FROM {figures_of_columns})
    UNION ALL (WITH profiled AS {exceptions} SELECT 'exceptions', * FROM {figures_of_columns})
    UNION ALL (WITH profiled AS {dq_summary} SELECT 'dq_summary', * FROM {figures_of_columns})
    UNION ALL (WITH profiled AS {dq_issues_long} SELECT 'dq_issues_long', * FROM {figures_of_columns})
)
