WITH days AS (
    SELECT DISTINCT booking_location, date FROM fact_volume_daily
    WHERE booking_location IS NOT NULL AND date <= DATE '2025-12-31'
),
periods AS (
    SELECT *,
           (SELECT CAST(ifnull(sum(v.transactions_count), 0) AS BIGINT) FROM fact_volume_daily v
            WHERE v.booking_location = days.booking_location
              AND v.date BETWEEN days.date - 29 AND days.date) AS transactions_count,
           (SELECT count(*) FROM fact_events_raw e
            WHERE e.booking_location = days.booking_location AND e.product IS NOT NULL
              AND e.event_type = 'Incident'
              AND e.event_date BETWEEN days.date - 29 AND days.date) AS incidents
    FROM days
)
SELECT *, if(transactions_count > 0, incidents / transactions_count * 1000, 0) AS rate_per_1k_txn
FROM periods
