WITH causes AS (
    SELECT booking_location, event_date, root_cause, count(*) AS n FROM {events_clean} GROUP BY ALL
),
days AS (
    SELECT booking_location, event_date, CAST(sum(n) AS BIGINT) AS event_count,
           first(root_cause ORDER BY n DESC, root_cause) FILTER (root_cause IS NOT NULL) AS main_cause,
           ifnull(max(n) FILTER (root_cause IS NOT NULL), 0) AS main_cause_count
    FROM causes
    GROUP BY ALL
),
business AS (
    FROM (SELECT DISTINCT booking_location, date AS event_date FROM fact_volume_daily)
    LEFT JOIN days USING (booking_location, event_date)
)
SELECT d.booking_location, d.event_date, d.event_count, count(*) AS observed_days,
       avg(ifnull(p.event_count, 0)) AS usual_count, d.main_cause, d.main_cause_count
FROM days d
JOIN business p ON p.booking_location = d.booking_location AND d.event_date - p.event_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING observed_days >= 14 AND d.event_count > usual_count + 6 * sqrt(greatest(usual_count, 1))
