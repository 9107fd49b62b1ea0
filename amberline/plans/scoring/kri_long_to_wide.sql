WITH latest AS (
    SELECT make_date(year(year_month), month(year_month), 1) AS year_month,
           region, booking_location, team, product, lower(kri_id) AS kri,
           last(value ORDER BY line_id) AS value
    FROM {accepted_kri_lines}
    WHERE regexp_full_match(kri_id, 'KRI_(0[1-9]|1[0-3])')
    GROUP BY ALL
)
FROM latest PIVOT (max(value) FOR kri IN (
    'kri_01', 'kri_02', 'kri_03', 'kri_04', 'kri_05', 'kri_06', 'kri_07',
    'kri_08', 'kri_09', 'kri_10', 'kri_11', 'kri_12', 'kri_13'))
