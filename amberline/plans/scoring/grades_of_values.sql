-- Grades the rows of a relation `kri_values`, which the user of this definition supplies.
-- Points are null where a row can't be graded.
SELECT kri_values.*, greenmax, ambermax, weight,
       CASE WHEN isnan(value) THEN NULL
            WHEN value <= greenmax THEN 0.0
            WHEN value <= ambermax THEN 0.5
            WHEN value > ambermax THEN 1.0 END AS points
FROM kri_values LEFT JOIN {usable_thresholds} USING (kri_id)
