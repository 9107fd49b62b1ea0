WITH timed AS (
    SELECT *, ifnull(close_date <= DATE '2025-12-31', false) AS closed,
           if(closed, close_date, DATE '2025-12-31') - event_date AS duration,
           sla_days IS NOT NULL AND duration >= 0 AS rated
    FROM {events_by_month}
),
classes AS (
    SELECT year_month, region, team, event_type,
           count(*) FILTER (rated AND duration <= sla_days AND closed) AS met_count,
           count(*) FILTER (rated AND duration > sla_days) AS breached_count,
           count(*) FILTER (rated AND duration <= sla_days AND NOT closed) AS pending_count,
           count(*) FILTER (NOT rated) AS unrated_count
    FROM timed
    GROUP BY ALL
)
SELECT *, met_count / nullif(met_count + breached_count, 0) AS attainment FROM classes
