SELECT volume.*,
       count(*) FILTER (kri_id = 'KRI_01') AS incidents,
       count(*) FILTER (kri_id = 'KRI_02') AS open_incidents_over_30,
       count(*) FILTER (kri_id = 'KRI_03') AS complaints,
       CAST(ifnull(sum(amount) FILTER (kri_id = 'KRI_04'), 0) AS BIGINT) AS substantiated_complaints,
       count(*) FILTER (kri_id = 'KRI_05') AS processing_errors,
       count(*) FILTER (kri_id = 'KRI_06') AS open_items_over_sla,
       count(*) FILTER (kri_id = 'KRI_07') AS overdue_tasks,
       count(*) FILTER (kri_id = 'KRI_08') AS kyc_overdue,
       count(*) FILTER (kri_id = 'KRI_09') AS high_risk_txns,
       count(*) FILTER (kri_id = 'KRI_10') AS recon_breaks,
       count(*) FILTER (kri_id = 'KRI_11') AS limit_breaches,
       count(*) FILTER (kri_id = 'KRI_12') AS dq_issues,
       count(*) FILTER (kri_id = 'KRI_13') AS closed_incidents,
       CAST(ifnull(sum(amount) FILTER (kri_id = 'KRI_13'), 0) AS BIGINT) AS closure_days
FROM {monthly_volume} AS volume
LEFT JOIN {kri_inputs} USING (year_month, region, booking_location, team, product)
GROUP BY ALL
