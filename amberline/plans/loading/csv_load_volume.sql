SELECT line_id, TRY_CAST(f[1] AS DATE) AS date, f[2] AS booking_location, f[3] AS region, f[4] AS team,
       f[5] AS product, TRY_CAST(f[6] AS INT) AS transactions_count,
       TRY_CAST(f[7] AS INT) AS clients_count
FROM {line_fields}
WHERE layout = 'volume' AND len(f) = 7 AND is_date[1] AND is_int[6] AND is_int[7]
