WITH counts AS (
    SELECT year_month, region, booking_location, team, product, kri_id,
           CAST(sum(amount) AS BIGINT) AS numerator, max(amount) AS largest,
           kri_id IN ('KRI_01', 'KRI_05', 'KRI_09', 'KRI_10', 'KRI_11', 'KRI_12') AS per_txn
    FROM {kri_inputs}
    WHERE kri_id != 'KRI_13'
    GROUP BY ALL
),
reduced AS (
    SELECT *, if(per_txn, transactions_count, clients_count) AS denominator,
           (numerator - largest) / denominator * if(per_txn, 1000, 10000) AS value_without
    FROM {kri_graded}
    JOIN counts USING (year_month, region, booking_location, team, product, kri_id)
    JOIN {monthly_volume} USING (year_month, region, booking_location, team, product)
)
SELECT year_month, region, booking_location, team, product, kri_id, numerator, denominator, traffic_light,
       CASE WHEN value_without <= greenmax THEN 'Green' WHEN value_without <= ambermax THEN 'Amber'
            ELSE 'Red' END AS light_without
FROM reduced
WHERE numerator > 0 AND denominator > 0 AND light_without != traffic_light
