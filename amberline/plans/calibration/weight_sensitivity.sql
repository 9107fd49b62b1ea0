WITH cases AS (
    SELECT year_month, kri_id,
           100 * sum(weight * points) OVER one_score / nullif(sum(weight) OVER one_score, 0) AS usual,
           100 * (sum(weight * points) OVER one_score - weight * points)
               / nullif(sum(weight) OVER one_score - weight, 0) AS reduced
    FROM {kri_points}
    WHERE points IS NOT NULL
    WINDOW one_score AS (PARTITION BY year_month, region, booking_location, team, product)
)
SELECT year_month, kri_id, count(*) AS slice_count, avg(reduced) AS mean_score_without,
       avg(abs(reduced - usual)) AS mean_abs_shift, max(abs(reduced - usual)) AS max_abs_shift
FROM cases
WHERE usual IS NOT NULL AND reduced IS NOT NULL
GROUP BY ALL
