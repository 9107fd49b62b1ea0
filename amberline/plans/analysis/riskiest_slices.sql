WITH scores AS (
    SELECT year_month, region, booking_location, team, product,
           100 * sum(weight * points) / nullif(sum(weight), 0) AS risk_score,
           first(kri_id ORDER BY weight * points DESC NULLS LAST, kri_id) AS top_kri_id
    FROM {kri_points}
    GROUP BY ALL
)
SELECT year_month, region,
       CAST(row_number() OVER (
           PARTITION BY year_month, region
           ORDER BY risk_score DESC, booking_location NULLS LAST, team NULLS LAST, product NULLS LAST
       ) AS INT) AS slice_rank,
       booking_location, team, product, risk_score, top_kri_id
FROM scores
WHERE year_month IS NOT NULL AND risk_score > 0
QUALIFY slice_rank <= 10
