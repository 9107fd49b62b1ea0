SELECT make_date(year(event_date), month(event_date), 1) AS year_month, * FROM {events_clean}
