WITH graded AS {kri_points},
bounds AS (
    SELECT kri_id, list(value ORDER BY value)[(count(*) - 1) * 50 // 100 + 1] AS new_green,
           list(value ORDER BY value)[(count(*) - 1) * 85 // 100 + 1] AS new_amber
    FROM graded
    GROUP BY kri_id
),
regraded AS (
    SELECT *, CASE WHEN value <= new_green THEN 0 WHEN value <= new_amber THEN 0.5 ELSE 1 END AS new_points
    FROM graded JOIN bounds USING (kri_id)
)
SELECT year_month, region, booking_location, team, product,
       100 * sum(weight * points) / nullif(sum(weight), 0) AS current_score,
       100 * sum(weight * new_points) / nullif(sum(weight), 0) AS new_score,
       count(*) FILTER (new_points > points) AS lights_worse,
       count(*) FILTER (new_points < points) AS lights_better
FROM regraded
GROUP BY ALL
