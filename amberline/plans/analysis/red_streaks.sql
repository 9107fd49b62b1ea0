WITH reds AS (
    SELECT *, [region, booking_location, team, product, kri_id] AS series
    FROM {kri_graded}
    WHERE traffic_light = 'Red' AND year_month IS NOT NULL
),
starts AS (
    FROM reds r ANTI JOIN reds p
      ON p.series IS NOT DISTINCT FROM r.series AND p.year_month = r.year_month - INTERVAL 1 MONTH
),
placed AS (
    SELECT r.*, max(s.year_month) AS first_month
    FROM reds r JOIN starts s ON s.series IS NOT DISTINCT FROM r.series AND s.year_month <= r.year_month
    GROUP BY ALL
)
SELECT region, booking_location, team, product, kri_id, first_month, max(year_month) AS last_month,
       CAST(count(*) AS INT) AS month_count, max(value) AS peak_value,
       bool_or(year_month = DATE '2025-12-01') AS ongoing
FROM placed
GROUP BY ALL
HAVING count(*) >= 2
