SELECT result_name, row_count, ifnull(CAST(total AS DOUBLE), 0) AS control_total
FROM (
    SELECT 'events_clean', count(*), sum(amount_chf) FROM {events_clean}
    UNION ALL SELECT 'kri_monthly', count(*), sum(kri_06_open_items_over_sla_per_10k_clients)
              FROM {kri_monthly}
    UNION ALL SELECT 'kri_graded', count(*), sum(contribution) FROM {kri_graded}
    UNION ALL SELECT 'risk_score', count(*), sum(risk_score) FROM {risk_score}
    UNION ALL SELECT 'exceptions', count(*), sum(age_days) FROM {exceptions}
    UNION ALL SELECT 'dq_summary', count(*), sum(cnt) FROM {dq_summary}
    UNION ALL SELECT 'dq_issues_long', count(*), sum(amount_chf) FROM {dq_issues_long}
) AS results(result_name, row_count, total)
