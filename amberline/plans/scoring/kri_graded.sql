SELECT * EXCLUDE (points),
       CASE points WHEN 0 THEN 'Green' WHEN 0.5 THEN 'Amber' ELSE 'Red' END AS traffic_light,
       CAST(points AS DOUBLE) AS points, CAST(weight * points AS DOUBLE) AS contribution
FROM {kri_points}
WHERE points IS NOT NULL
