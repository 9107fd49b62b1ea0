SELECT year_month, region, booking_location, team, product,
       CASE WHEN region IS NULL OR team IS NULL THEN 'null_key'
            WHEN reported IS NULL THEN 'no_volume'
            WHEN least(ifnull(transactions_count, 0), ifnull(clients_count, 0)) <= 0
                THEN 'no_denominator' END AS reason,
       count(*) AS event_count,
       count(*) FILTER (severity IN ('High', 'Critical')) AS high_severity_count
FROM {events_by_month}
LEFT JOIN (SELECT *, true AS reported FROM {monthly_volume})
    USING (year_month, region, booking_location, team, product)
WHERE reason IS NOT NULL
GROUP BY ALL
