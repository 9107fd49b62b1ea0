WITH earlier AS {kri_graded},
events AS {merged_events},
volume AS {merged_volume},
later AS (WITH fact_events_raw AS (FROM events), fact_volume_daily AS (FROM volume) FROM {kri_graded})
SELECT l.year_month, l.region, l.booking_location, l.team, l.product, l.kri_id,
       e.value AS old_value, l.value AS new_value,
       e.traffic_light AS old_light, l.traffic_light AS new_light
FROM later l LEFT JOIN earlier e
  ON l.year_month IS NOT DISTINCT FROM e.year_month
 AND [l.region, l.booking_location, l.team, l.product, l.kri_id]
     IS NOT DISTINCT FROM [e.region, e.booking_location, e.team, e.product, e.kri_id]
WHERE e.value IS DISTINCT FROM l.value
