SELECT e.event_id, e.event_type, e.event_date, e.region, e.booking_location, e.team, e.product,
       d.year, d.month_name, d.quarter, d.week, l.region AS listed_region,
       l.booking_location IS NOT NULL AS location_known,
       t.team IS NOT NULL AS team_known,
       p.product IS NOT NULL AS product_known
FROM {events_clean} e
LEFT JOIN dim_date d ON d.date = e.event_date
LEFT JOIN dim_booking_location l ON l.booking_location = e.booking_location
LEFT JOIN dim_team t ON t.team = e.team
LEFT JOIN dim_product p ON p.product = e.product
