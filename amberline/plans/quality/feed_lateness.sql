WITH first_records AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received
    FROM event_feed ANTI JOIN fact_events_raw USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) = 1
)
SELECT source_system, count(*) AS event_count, avg(lag) AS mean_lag_days,
       list_sort(list(lag))[(85 * count(*) + 99) // 100] AS p85_lag_days, max(lag) AS max_lag_days,
       count(*) FILTER (received > last_day(event_date)) AS after_month_end
FROM (SELECT *, CAST(received - event_date AS INT) AS lag FROM first_records)
WHERE event_date IS NOT NULL
GROUP BY source_system
