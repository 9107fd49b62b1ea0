SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'fact_events_raw', event_id FROM fact_events_raw
    UNION ALL SELECT 'fact_events_raw', event_id FROM event_feed
    UNION ALL SELECT 'dim_date', CAST(date AS VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_booking_location', booking_location FROM dim_booking_location
    UNION ALL SELECT 'dim_team', team FROM dim_team
    UNION ALL SELECT 'dim_product', product FROM dim_product
    UNION ALL SELECT 'kri_thresholds', kri_id FROM kri_thresholds
) AS all_keys(table_name, key_value)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
