WITH bounds AS (
    SELECT kri_id, year(year_month) || 'Q' || quarter(year_month) AS quarter, count(*) AS value_count,
           quantile_cont(value, 0.5) AS new_greenmax, quantile_cont(value, 0.85) AS new_ambermax
    FROM {kri_long}
    WHERE year_month IS NOT NULL
    GROUP BY ALL
)
SELECT bounds.*, greenmax, ambermax,
       new_greenmax - greenmax AS green_drift, new_ambermax - ambermax AS amber_drift
FROM bounds LEFT JOIN kri_thresholds USING (kri_id)
