WITH days AS (
    SELECT [region, booking_location, team, product] AS slice, date, count(*) AS n,
           count(DISTINCT [transactions_count, clients_count]) AS different,
           count(*) FILTER (ifnull(transactions_count, -1) < 0 OR ifnull(clients_count, -1) < 0) AS bad
    FROM fact_volume_daily
    WHERE date IS NOT NULL
    GROUP BY ALL
),
missing AS (
    SELECT slice, date
    FROM (SELECT slice, min(date) AS first_day, max(date) AS last_day FROM days GROUP BY slice)
    JOIN dim_date ON date BETWEEN first_day AND last_day AND isodow(date) <= 5
    EXCEPT SELECT slice, date FROM days
)
SELECT make_date(year(date), month(date), 1) AS year_month,
       slice[1] AS region, slice[2] AS booking_location, slice[3] AS team, slice[4] AS product,
       CAST(sum(n) AS BIGINT) AS row_count, count(*) FILTER (n > 0) AS reported_days,
       count(*) FILTER (n = 0) AS missing_days, CAST(sum(n - different) AS BIGINT) AS repeated_rows,
       CAST(sum(bad) AS BIGINT) AS unusable_rows
FROM (FROM days UNION ALL SELECT *, 0, 0, 0 FROM missing)
GROUP BY ALL
