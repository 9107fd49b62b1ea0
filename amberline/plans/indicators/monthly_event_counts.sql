SELECT year_month, region, booking_location, team, product, event_type,
       count(*) AS event_count,
       count(*) FILTER (severity IN ('High', 'Critical')) AS high_severity_count,
       CAST(ifnull(sum(amount_chf), 0) AS DECIMAL(28, 2)) AS amount_chf_sum,
       CAST(ifnull(sum(mandatory_fields_missing_count), 0) AS BIGINT) AS missing_fields_sum,
       CAST(ifnull(sum(is_repeat), 0) AS BIGINT) AS repeat_count,
       CAST(ifnull(sum(is_substantiated), 0) AS BIGINT) AS substantiated_count
FROM {events_by_month}
GROUP BY ALL
