WITH causes AS (
    SELECT event_type, root_cause, count(*) AS event_count,
           CAST(ifnull(sum(amount_chf), 0) AS DECIMAL(28, 2)) AS amount_chf_sum
    FROM {events_clean}
    GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS cause_rank,
       sum(event_count) OVER ranked / sum(event_count) OVER (PARTITION BY event_type) AS cumulative_share
FROM causes
WINDOW ranked AS (PARTITION BY event_type ORDER BY event_count DESC, root_cause NULLS LAST)
