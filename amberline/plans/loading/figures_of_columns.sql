-- Rows, nulls and text length of each column of a relation `profiled`, which the user supplies.
SELECT column_name, unnest(figures) FROM (
    UNPIVOT (
        SELECT struct_pack(
            row_count := count(*),
            null_count := count(*) - count(COLUMNS(*)),
            distinct_count := count(DISTINCT COLUMNS(*)),
            text_length := if(typeof(min(COLUMNS(*))) = 'VARCHAR',
                              CAST(ifnull(sum(length(CAST(COLUMNS(*) AS VARCHAR))), 0) AS BIGINT), NULL))
        FROM profiled
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
