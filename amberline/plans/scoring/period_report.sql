SELECT k.*, risk_score, amber_count, red_count
FROM {kri_monthly} k
JOIN {risk_score} s
  ON (k.year_month, k.region, k.booking_location, k.team, k.product)
     IS NOT DISTINCT FROM (s.year_month, s.region, s.booking_location, s.team, s.product)
WHERE k.year_month BETWEEN DATE '2025-04-01' AND DATE '2025-06-01'
