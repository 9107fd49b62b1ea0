WITH pools AS (
    SELECT struct_pack(year_month,
                       level := ['total', 'region', 'booking_location', 'team', 'product'][depth + 1],
                       region := if(depth >= 1, region, NULL),
                       booking_location := if(depth >= 2, booking_location, NULL),
                       team := if(depth >= 3, team, NULL),
                       product := if(depth >= 4, product, NULL)) AS pool, * EXCLUDE (depth)
    FROM (SELECT *, unnest(range(5)) AS depth FROM {kri_components})
)
SELECT unnest(pool), COLUMNS('^kri_'), risk_score FROM {scores_of_pools}
