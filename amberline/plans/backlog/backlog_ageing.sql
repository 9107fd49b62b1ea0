SELECT booking_location, event_type,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            ELSE '0-30' END AS age_band,
       count(*) AS open_count, count(*) FILTER (age > sla_days) AS over_sla_count,
       CAST(ifnull(sum(amount_chf), 0) AS DECIMAL(28, 2)) AS amount_chf_sum,
       first(event_id ORDER BY age DESC, event_id) AS oldest_event_id,
       CAST(max(age) AS INT) AS oldest_age_days
FROM (SELECT *, DATE '2025-12-31' - event_date AS age FROM {events_clean})
WHERE ifnull(close_date > DATE '2025-12-31', true)
GROUP BY ALL
