WITH pools AS (
    SELECT struct_pack(year_month,
                       by_region := subset & 1 > 0, by_team := subset & 2 > 0,
                       by_product := subset & 4 > 0,
                       region := if(subset & 1 > 0, region, NULL),
                       team := if(subset & 2 > 0, team, NULL),
                       product := if(subset & 4 > 0, product, NULL)) AS pool, * EXCLUDE (subset)
    FROM (SELECT *, unnest(range(8)) AS subset FROM {kri_components})
)
SELECT unnest(pool), pooled_rows AS slice_count, risk_score, red_count FROM {scores_of_pools}
