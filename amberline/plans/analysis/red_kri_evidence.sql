SELECT year_month, region, booking_location, team, product, kri_id,
       event_id, event_type, event_date, severity, amount_chf
FROM {kri_graded}
JOIN {kri_inputs} USING (year_month, region, booking_location, team, product, kri_id)
WHERE traffic_light = 'Red'
