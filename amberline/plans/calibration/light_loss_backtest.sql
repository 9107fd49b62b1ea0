WITH months AS {monthly_volume},
losses AS (SELECT e.*, loss_chf FROM {events_clean} e JOIN event_losses USING (event_id)),
cases AS (
    SELECT m.year_month, region, booking_location, team, product, sum(l.transactions_count) AS transactions
    FROM months m
    JOIN months l USING (region, booking_location, team, product)
    WHERE date_diff('month', m.year_month, l.year_month) BETWEEN 1 AND 3 AND m.year_month <= DATE '2025-09-01'
    GROUP BY ALL
    HAVING transactions > 0
),
harmed AS (
    SELECT year_month, region, booking_location, team, product, transactions,
           ifnull(sum(loss_chf) FILTER (date_diff('month', year_month, event_date) BETWEEN 1 AND 3), 0) AS loss
    FROM cases
    LEFT JOIN losses USING (region, booking_location, team, product)
    GROUP BY ALL
),
lights AS (
    SELECT kri_id, traffic_light, count(*) AS case_count, count(*) FILTER (loss > 0) AS harmed_count,
           CAST(sum(loss) AS DECIMAL(28, 2)) AS later_loss_chf,
           CAST(sum(transactions) AS BIGINT) AS later_transactions,
           CAST(sum(loss) AS DOUBLE) / sum(transactions) * 1000 AS loss_per_1k_txn
    FROM harmed
    JOIN {kri_graded} USING (year_month, region, booking_location, team, product)
    GROUP BY ALL
)
SELECT l.*, l.loss_per_1k_txn / g.loss_per_1k_txn AS lift
FROM lights l
LEFT JOIN lights g ON g.kri_id = l.kri_id AND g.traffic_light = 'Green' AND g.loss_per_1k_txn > 0
