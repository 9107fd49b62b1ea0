-- The 13 KRIs next to the columns of a relation `totals`, which the user of this definition supplies.
SELECT * EXCLUDE (txn, clients),
       ifnull(incidents / txn * 1000, 0) AS kri_01_incident_rate_per_1k_txn,
       ifnull(open_incidents_over_30 / clients * 10000, 0)
           AS kri_02_aged_open_inc_over30_per_10k_clients,
       ifnull(complaints / clients * 10000, 0) AS kri_03_complaint_rate_per_10k_clients,
       ifnull(substantiated_complaints / clients * 10000, 0)
           AS kri_04_substantiated_complaints_per_10k_clients,
       ifnull(processing_errors / txn * 1000, 0) AS kri_05_processing_error_rate_per_1k_txn,
       ifnull(open_items_over_sla / clients * 10000, 0) AS kri_06_open_items_over_sla_per_10k_clients,
       ifnull(overdue_tasks / clients * 10000, 0) AS kri_07_overdue_tasks_per_10k_clients,
       ifnull(kyc_overdue / clients * 10000, 0) AS kri_08_kyc_overdue_per_10k_clients,
       ifnull(high_risk_txns / txn * 1000, 0) AS kri_09_high_risk_txn_per_1k_txn,
       ifnull(recon_breaks / txn * 1000, 0) AS kri_10_recon_breaks_per_1k_txn,
       ifnull(limit_breaches / txn * 1000, 0) AS kri_11_limit_breaches_per_1k_txn,
       ifnull(dq_issues / txn * 1000, 0) AS kri_12_dq_issues_per_1k_txn,
       ifnull(closure_days / nullif(closed_incidents, 0), 0) AS kri_13_avg_incident_closure_days
FROM (
    SELECT *, nullif(greatest(transactions_count, 0), 0) AS txn,
           nullif(greatest(clients_count, 0), 0) AS clients
    FROM totals
)
