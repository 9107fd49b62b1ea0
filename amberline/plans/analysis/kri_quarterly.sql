WITH pools AS (
    SELECT struct_pack(quarter := year(year_month) || 'Q' || quarter(year_month),
                       region, booking_location, team, product) AS pool, *
    FROM {kri_components}
    WHERE year_month IS NOT NULL
)
SELECT unnest(pool), pooled_rows AS month_count, COLUMNS('^kri_'), risk_score FROM {scores_of_pools}
