SELECT CAST(NULL AS BIGINT) AS delivery_id, * FROM fact_volume_daily
UNION ALL
SELECT DISTINCT * EXCLUDE (file_name, received_at) FROM volume_feed
