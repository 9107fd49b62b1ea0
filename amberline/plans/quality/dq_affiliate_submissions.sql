WITH sent AS (
    SELECT make_date(year(year_month), month(year_month), 1) AS year_month,
           region, booking_location, team, product, list_value(*COLUMNS('^kri_')) AS kris
    FROM affiliate_kris
),
months AS (
    SELECT * EXCLUDE (kris), count(*) AS submission_count, count(DISTINCT kris) AS version_count,
           CAST(sum(len([v FOR v IN kris IF v IS NULL OR isnan(v)])) AS BIGINT) AS missing_values,
           CAST(sum(len([v FOR v IN kris IF v < 0])) AS BIGINT) AS negative_values
    FROM sent
    GROUP BY ALL
),
owed AS (
    SELECT CAST(unnest(generate_series(min(year_month), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS year_month,
           region, booking_location, team, product
    FROM months
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY region, booking_location, team, product
)
FROM months WHERE year_month IS NULL OR submission_count > 1 OR missing_values > 0 OR negative_values > 0
UNION ALL
SELECT *, 0, 0, 0, 0 FROM owed ANTI JOIN months USING (year_month, region, booking_location, team, product)
