SELECT DISTINCT last_day(date) AS month_end FROM dim_date
