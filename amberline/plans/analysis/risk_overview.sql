WITH lights AS (
    SELECT year_month, count(*) FILTER (points = 0) AS green_count,
           count(*) FILTER (points = 0.5) AS amber_count, count(*) FILTER (points = 1) AS red_count
    FROM {kri_points}
    GROUP BY ALL
),
scores AS (
    SELECT year_month, count(*) AS slice_count, avg(risk_score) AS mean_score,
           max(risk_score) AS max_score
    FROM {risk_score}
    GROUP BY ALL
)
SELECT scores.year_month, slice_count, green_count, amber_count, red_count, mean_score, max_score
FROM scores JOIN lights ON scores.year_month IS NOT DISTINCT FROM lights.year_month
