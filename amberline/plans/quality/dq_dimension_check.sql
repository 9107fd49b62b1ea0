WITH facts AS (
    SELECT 'fact_events_raw' AS table_name, event_date AS date, region, booking_location, team, product
    FROM fact_events_raw
    UNION ALL
    SELECT 'fact_volume_daily', date, region, booking_location, team, product FROM fact_volume_daily
),
findings(table_name, check_name, bad_value) AS (
    SELECT table_name, 'unknown_location', booking_location
    FROM facts ANTI JOIN dim_booking_location USING (booking_location)
    UNION ALL
    SELECT table_name, 'unknown_team', team FROM facts ANTI JOIN dim_team USING (team)
    UNION ALL
    SELECT table_name, 'unknown_product', product FROM facts ANTI JOIN dim_product USING (product)
    UNION ALL
    SELECT table_name, 'unknown_date', CAST(date AS VARCHAR) FROM facts ANTI JOIN dim_date USING (date)
    UNION ALL
    SELECT table_name, 'wrong_region', booking_location
    FROM facts JOIN dim_booking_location listed USING (booking_location)
    WHERE facts.region != listed.region
)
SELECT *, count(*) AS row_count FROM findings WHERE bad_value IS NOT NULL GROUP BY ALL
