SELECT make_date(year(month_end), month(month_end), 1) AS year_month,
       region, booking_location, team, product, event_type,
       count(*) AS open_count,
       count(*) FILTER (age_days > 30) AS open_over_30,
       count(*) FILTER (age_days > sla_days) AS open_over_sla,
       count(*) FILTER (due_date < month_end) AS overdue_count,
       avg(age_days) AS avg_age_days
FROM {open_events}
GROUP BY ALL
