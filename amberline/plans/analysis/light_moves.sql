WITH graded AS (SELECT *, [region, booking_location, team, product, kri_id] AS series FROM {kri_graded})
SELECT g.*, p.traffic_light AS previous_light, p.points AS previous_points
FROM graded g
JOIN graded p
  ON p.series IS NOT DISTINCT FROM g.series AND p.year_month = g.year_month - INTERVAL 1 MONTH
