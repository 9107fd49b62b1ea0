SELECT year_month, region, booking_location, team, product,
       count(*) AS closed_incidents, avg(days) AS avg_incident_closure_days
FROM {closed_incidents}
GROUP BY ALL
