SELECT view_name, year_month, row_count, ifnull(CAST(total AS DOUBLE), 0) AS control_total
FROM (
    SELECT 'v_events_clean', year_month, count(*), sum(amount_chf) FROM {events_by_month} GROUP BY ALL
    UNION ALL
    SELECT 'v_monthly_volume', year_month, count(*), sum(transactions_count)
    FROM {monthly_volume} GROUP BY ALL
    UNION ALL
    SELECT 'v_monthly_event_counts', year_month, count(*), sum(event_count)
    FROM {monthly_event_counts} GROUP BY ALL
    UNION ALL
    SELECT 'v_open_snapshot', year_month, count(*), sum(open_count) FROM {open_snapshot} GROUP BY ALL
    UNION ALL
    SELECT 'v_kri_monthly', year_month, count(*), sum(kri_01_incident_rate_per_1k_txn)
    FROM {kri_monthly} GROUP BY ALL
) AS views(view_name, year_month, row_count, total)
