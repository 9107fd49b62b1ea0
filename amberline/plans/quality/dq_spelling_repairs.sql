WITH used AS (
    UNPIVOT (
        SELECT 'fact_events_raw' AS table_name, booking_location, team, product FROM fact_events_raw
        UNION ALL SELECT 'fact_volume_daily', booking_location, team, product FROM fact_volume_daily
    ) ON booking_location, team, product INTO NAME column_name VALUE bad_value
),
listed AS (
    SELECT column_name, lower(nfc_normalize(trim(key))) AS spelling, min(key) AS listed_value
    FROM (
        SELECT 'booking_location', booking_location FROM dim_booking_location
        UNION ALL SELECT 'team', team FROM dim_team
        UNION ALL SELECT 'product', product FROM dim_product
    ) AS all_keys(column_name, key)
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT table_name, column_name, bad_value, listed_value, count(*) AS row_count
FROM used JOIN listed USING (column_name)
WHERE spelling = lower(nfc_normalize(trim(bad_value))) AND bad_value != listed_value
GROUP BY ALL
