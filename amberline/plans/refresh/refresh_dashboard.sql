SELECT result_name, row_count, ifnull(CAST(total AS DOUBLE), 0) AS control_total
FROM (
    SELECT 'risk_overview', count(*), sum(red_count) FROM {risk_overview}
    UNION ALL SELECT 'risk_trend', count(*), sum(risk_score) FROM {risk_trend}
    UNION ALL SELECT 'risk_drilldown', count(*), sum(risk_score) FROM {risk_drilldown}
    UNION ALL SELECT 'risk_cube', count(*), sum(slice_count) FROM {risk_cube}
    UNION ALL SELECT 'top_drivers', count(*), sum(contribution) FROM {top_drivers}
    UNION ALL SELECT 'riskiest_slices', count(*), sum(risk_score) FROM {riskiest_slices}
) AS results(result_name, row_count, total)
