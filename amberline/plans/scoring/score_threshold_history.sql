WITH versions AS (
    SELECT k.*, h.greenmax, h.ambermax, h.weight,
           h.weight IS NOT NULL AND NOT isnan(h.greenmax) AND NOT isnan(h.ambermax) AS usable
    FROM {kri_long} k
    LEFT JOIN kri_threshold_history h ON h.kri_id = k.kri_id AND h.valid_from <= last_day(k.year_month)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY year_month, region, booking_location, team, product, k.kri_id
        ORDER BY h.valid_from DESC, h.version_id DESC)
),
graded AS (
    SELECT *, if(usable, CASE WHEN value <= greenmax THEN 0 WHEN value <= ambermax THEN 0.5 ELSE 1 END,
                 NULL) AS points
    FROM versions
)
SELECT year_month, region, booking_location, team, product,
       count(points) AS graded_count, count(*) FILTER (points = 1) AS red_count,
       100 * sum(weight * points) / nullif(sum(weight) FILTER (usable), 0) AS risk_score
FROM graded
GROUP BY ALL
