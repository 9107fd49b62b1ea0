WITH usual AS {kri_points},
sound_events AS (
    FROM fact_events_raw WHERE NOT ifnull(amount_chf < 0 OR mandatory_fields_missing_count > 0, false)
),
reduced AS (WITH fact_events_raw AS (FROM sound_events) FROM {kri_points})
SELECT u.year_month, u.region, u.booking_location, u.team, u.product,
       100 * sum(u.weight * u.points) / nullif(sum(u.weight), 0) AS risk_score,
       100 * sum(r.weight * r.points) / nullif(sum(r.weight), 0) AS strict_score,
       count(*) FILTER (u.points != r.points) AS lights_changed
FROM usual u JOIN reduced r
  ON u.year_month IS NOT DISTINCT FROM r.year_month
 AND [u.region, u.booking_location, u.team, u.product, u.kri_id]
     IS NOT DISTINCT FROM [r.region, r.booking_location, r.team, r.product, r.kri_id]
GROUP BY ALL
HAVING lights_changed > 0
