-- The fields `f` of each line whose quotes are in order, and which of them are null or fit a type.
WITH split AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS f
    FROM inbox_lines
    WHERE line_no != 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*')
)
SELECT *,
       [x IS NULL OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND x >= '0001'
                      AND TRY_CAST(x AS DATE) IS NOT NULL) FOR x IN f] AS is_date,
       [x IS NULL OR (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INT) IS NOT NULL) FOR x IN f]
           AS is_int
FROM split
