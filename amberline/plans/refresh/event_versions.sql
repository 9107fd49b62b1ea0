SELECT CAST(NULL AS BIGINT) AS delivery_id, * FROM fact_events_raw
UNION
SELECT * EXCLUDE (file_name, received_at) FROM event_feed WHERE event_id IS NOT NULL
