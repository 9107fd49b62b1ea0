SELECT DISTINCT year_month, region, booking_location, team, product, known_month,
       count(*) OVER (one_value ORDER BY known_month RANGE CURRENT ROW) AS newly_closed,
       count(*) OVER (one_value ORDER BY known_month) AS closed_incidents,
       avg(days) OVER (one_value ORDER BY known_month) AS avg_closure_days
FROM {closed_incidents}
WINDOW one_value AS (PARTITION BY year_month, region, booking_location, team, product)
