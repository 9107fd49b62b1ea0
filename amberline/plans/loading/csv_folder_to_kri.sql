WITH fact_events_raw AS (
    FROM {csv_load_events} QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id)
),
fact_volume_daily AS {csv_load_volume}
FROM {kri_monthly}
