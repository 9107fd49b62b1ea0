WITH merged AS (SELECT * EXCLUDE (delivery_id) FROM {merged_events})
SELECT *, CASE WHEN event_id NOT IN (SELECT event_id FROM fact_events_raw) THEN 'inserted'
               WHEN event_id IN (SELECT event_id FROM (FROM merged EXCEPT FROM fact_events_raw))
                   THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM merged
