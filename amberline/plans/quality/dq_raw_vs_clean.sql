SELECT count(*) AS raw_count, count(*) FILTER (clean) AS clean_count,
       count(*) FILTER (NOT clean) AS rejected_count,
       count(*) FILTER (clean AND failing) AS clean_with_issue,
       count(*) FILTER (NOT clean AND NOT failing) AS rejected_without_issue
FROM (
    SELECT event_id IN (SELECT event_id FROM {events_clean}) AS clean,
           event_id IN (SELECT event_id FROM {dq_issues_long}) AS failing
    FROM fact_events_raw
)
