SELECT kri_id, count(*) AS value_count, quantile_cont(value, 0.5) AS greenmax,
       quantile_cont(value, 0.85) AS ambermax, weight
FROM {kri_long} LEFT JOIN kri_thresholds USING (kri_id)
GROUP BY kri_id, weight
