WITH days AS (SELECT DATE '2025-12-31' AS day)
SELECT * EXCLUDE (day) FROM {exceptions_on_days}
