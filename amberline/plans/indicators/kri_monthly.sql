WITH totals AS {kri_components}
SELECT year_month, region, booking_location, team, product, COLUMNS('^kri_') FROM {kris_of_totals}
