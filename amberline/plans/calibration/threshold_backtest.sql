WITH kris AS {kri_long},
histories AS (
    SELECT m.year_month, h.kri_id, count(*) AS history_count, list(h.value ORDER BY h.value) AS sorted
    FROM (SELECT DISTINCT year_month FROM kris) m
    JOIN kris h ON h.year_month < m.year_month AND h.year_month >= m.year_month - INTERVAL 12 MONTH
    GROUP BY ALL
),
bounds AS (
    SELECT kri_id, year_month, history_count,
           sorted[(history_count - 1) * 50 // 100 + 1] AS greenmax,
           sorted[(history_count - 1) * 85 // 100 + 1] AS ambermax
    FROM histories
)
SELECT bounds.*, count(*) FILTER (value <= greenmax) AS green_count,
       count(*) FILTER (value > greenmax AND value <= ambermax) AS amber_count,
       count(*) FILTER (value > ambermax) AS red_count
FROM bounds JOIN kris USING (kri_id, year_month)
GROUP BY ALL
