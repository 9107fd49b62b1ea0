WITH scores AS (SELECT *, [region, booking_location, team, product] AS slice FROM {risk_score})
SELECT s.year_month, s.region, s.booking_location, s.team, s.product, s.risk_score,
       p.risk_score AS previous_score, s.risk_score - p.risk_score AS score_change
FROM scores s
LEFT JOIN scores p
  ON p.slice IS NOT DISTINCT FROM s.slice AND p.year_month = s.year_month - INTERVAL 1 MONTH
WHERE s.year_month IS NOT NULL
