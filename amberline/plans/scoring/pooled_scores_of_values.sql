SELECT make_date(year(year_month), month(year_month), 1) AS year_month,
       region, booking_location, team, product,
       count(points) AS graded_count, count(*) - count(points) AS ungraded_count,
       count(*) FILTER (points = 1) AS red_count,
       100 * sum(weight * points) / nullif(sum(weight) FILTER (points IS NOT NULL), 0) AS risk_score
FROM {grades_of_values}
GROUP BY ALL
