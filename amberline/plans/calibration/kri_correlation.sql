WITH ranks AS (
    SELECT *, rank() OVER (PARTITION BY kri_id ORDER BY value)
                  + (count(*) OVER (PARTITION BY kri_id, value) - 1) / 2 AS mean_rank
    FROM {kri_long}
    WHERE COLUMNS('year_month|region|booking_location|team|product') IS NOT NULL
),
ids AS (SELECT printf('KRI_%02d', n) AS kri_id FROM range(1, 14) AS numbers(n)),
pairs AS (SELECT a.kri_id AS kri_a, b.kri_id AS kri_b FROM ids a JOIN ids b ON a.kri_id < b.kri_id),
measured AS (
    SELECT a.kri_id AS kri_a, b.kri_id AS kri_b, count(*) AS n, corr(a.mean_rank, b.mean_rank) AS r
    FROM ranks a JOIN ranks b USING (year_month, region, booking_location, team, product)
    GROUP BY ALL
)
SELECT kri_a, kri_b, ifnull(n, 0) AS row_count, if(isfinite(r), r, NULL) AS rank_correlation
FROM pairs LEFT JOIN measured USING (kri_a, kri_b)
