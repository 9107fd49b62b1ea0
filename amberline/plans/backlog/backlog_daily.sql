SELECT date, booking_location, count(*) AS open_count,
       count(*) FILTER (date - event_date > sla_days) AS over_sla_count,
       CAST(ifnull(sum(amount_chf), 0) AS DECIMAL(28, 2)) AS open_amount_chf
FROM {events_clean}
JOIN dim_date ON date BETWEEN event_date AND ifnull(close_date - 1, DATE 'infinity')
GROUP BY ALL
