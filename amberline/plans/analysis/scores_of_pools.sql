-- Totals the components of a relation `pools` per value of its struct column `pool`, then scores them.
WITH totals AS (
    SELECT pool, count(*) AS pooled_rows,
           sum(COLUMNS(* EXCLUDE (pool, year_month, region, booking_location, team, product)))
    FROM pools
    GROUP BY pool
),
wide AS (SELECT pool, pooled_rows, COLUMNS('^kri_') FROM {kris_of_totals}),
kri_values AS (
    SELECT pool, upper(left(kri, 6)) AS kri_id, value
    FROM (UNPIVOT wide ON COLUMNS('^kri_') INTO NAME kri VALUE value)
),
scores AS (
    SELECT pool, 100 * sum(weight * points) / nullif(sum(weight), 0) AS risk_score,
           count(*) FILTER (points = 1) AS red_count
    FROM {grades_of_values}
    GROUP BY pool
)
SELECT wide.*, risk_score, red_count FROM wide JOIN scores ON wide.pool IS NOT DISTINCT FROM scores.pool
