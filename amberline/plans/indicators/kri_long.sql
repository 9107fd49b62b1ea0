SELECT year_month, region, booking_location, team, product, upper(left(kri, 6)) AS kri_id, value
FROM (UNPIVOT {kri_monthly} ON COLUMNS('^kri_') INTO NAME kri VALUE value)
