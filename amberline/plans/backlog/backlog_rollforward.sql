WITH items AS (
    SELECT *, if(close_date IS NULL, DATE 'infinity', greatest(event_date, close_date)) AS leaves
    FROM {events_clean}
),
months AS (SELECT make_date(year(month_end), month(month_end), 1) AS year_month, * FROM {month_ends})
SELECT year_month, region, booking_location, team, product,
       count(*) FILTER (event_date < year_month) AS opening_count,
       count(*) FILTER (event_date >= year_month) AS opened_count,
       count(*) FILTER (leaves <= month_end) AS closed_count,
       count(*) FILTER (leaves > month_end) AS closing_count
FROM items JOIN months ON event_date <= month_end AND leaves >= year_month
GROUP BY ALL
