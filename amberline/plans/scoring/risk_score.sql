SELECT year_month, region, booking_location, team, product,
       100 * sum(weight * points) / nullif(sum(weight), 0) AS risk_score,
       count(*) FILTER (points = 0.5) AS amber_count, count(*) FILTER (points = 1) AS red_count
FROM {kri_points}
GROUP BY ALL
