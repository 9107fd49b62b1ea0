SELECT line_id, f[1] AS event_id, f[2] AS event_type, TRY_CAST(f[3] AS DATE) AS event_date,
       TRY_CAST(f[4] AS DATE) AS close_date, f[5] AS status, f[6] AS booking_location, f[7] AS region,
       f[8] AS team, f[9] AS product, f[10] AS severity, f[11] AS root_cause,
       TRY_CAST(f[12] AS DECIMAL(18, 2)) AS amount_chf, TRY_CAST(f[13] AS INT) AS is_repeat,
       TRY_CAST(f[14] AS INT) AS mandatory_fields_missing_count, TRY_CAST(f[15] AS INT) AS sla_days,
       TRY_CAST(f[16] AS DATE) AS due_date, TRY_CAST(f[17] AS INT) AS is_substantiated,
       f[18] AS client_segment, f[19] AS source_system
FROM {line_fields}
WHERE layout = 'events' AND len(f) = 19 AND f[1] IS NOT NULL
  AND is_date[3] AND is_date[4] AND is_date[16]
  AND is_int[13] AND is_int[14] AND is_int[15] AND is_int[17]
  AND ifnull(regexp_full_match(f[12], '-?[0-9]{1,16}(\.[0-9]{1,2})?'), true)
