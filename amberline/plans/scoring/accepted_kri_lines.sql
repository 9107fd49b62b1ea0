SELECT line_id, TRY_CAST(f[1] AS DATE) AS year_month, f[2] AS region, f[3] AS booking_location,
       f[4] AS team, f[5] AS product, f[6] AS kri_id, TRY_CAST(f[7] AS DOUBLE) AS value
FROM {line_fields}
WHERE layout = 'kri_long' AND len(f) = 7 AND is_date[1]
  AND ifnull(regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?'), true)
