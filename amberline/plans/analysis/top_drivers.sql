SELECT year_month, region, booking_location, team, product,
       CAST(row_number() OVER (one_score ORDER BY contribution DESC, kri_id) AS INT) AS driver_rank,
       kri_id, value, traffic_light, contribution,
       contribution / sum(contribution) OVER one_score AS score_share
FROM {kri_graded}
WHERE contribution > 0
WINDOW one_score AS (PARTITION BY year_month, region, booking_location, team, product)
QUALIFY driver_rank <= 3
