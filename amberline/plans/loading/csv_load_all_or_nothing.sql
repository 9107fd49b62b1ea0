WITH events AS {csv_load_events},
accepted AS (
    SELECT line_id, event_id IN (SELECT event_id FROM fact_events_raw)
                        OR line_id > min(line_id) OVER (PARTITION BY event_id) AS clashes
    FROM events
    UNION ALL
    SELECT line_id, false FROM {csv_load_volume}
),
judged AS (
    SELECT *, line_no != 1 AND clashes IS NULL AS malformed
    FROM inbox_lines LEFT JOIN accepted USING (line_id)
    WHERE layout IN ('events', 'volume')
)
SELECT file_name, layout, count(*) FILTER (line_no != 1) AS record_count,
       count(*) FILTER (malformed) AS malformed_count, count(*) FILTER (clashes) AS clash_count,
       min(line_no) FILTER (malformed OR clashes) AS first_bad_line,
       count(*) FILTER (malformed OR clashes) = 0 AS loaded
FROM judged
GROUP BY ALL
