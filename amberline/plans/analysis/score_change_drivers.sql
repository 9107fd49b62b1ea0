SELECT year_month, region, booking_location, team, product, kri_id, previous_light, traffic_light,
       100 * weight * (points - previous_points) / nullif(sum(weight) OVER one_score, 0) AS score_effect
FROM {light_moves}
WINDOW one_score AS (PARTITION BY year_month, region, booking_location, team, product)
QUALIFY previous_light != traffic_light
