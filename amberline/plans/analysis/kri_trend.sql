WITH kris AS (SELECT *, [region, booking_location, team, product, kri_id] AS series FROM {kri_long})
SELECT k.* EXCLUDE (series), p.value AS previous_value, k.value - p.value AS month_change,
       y.value AS year_ago_value, k.value - y.value AS year_change
FROM kris k
LEFT JOIN kris p
  ON p.series IS NOT DISTINCT FROM k.series AND p.year_month = k.year_month - INTERVAL 1 MONTH
LEFT JOIN kris y
  ON y.series IS NOT DISTINCT FROM k.series AND y.year_month = k.year_month - INTERVAL 12 MONTH
WHERE k.year_month IS NOT NULL
