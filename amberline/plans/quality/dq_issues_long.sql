SELECT * EXCLUDE (failed) FROM (
    UNPIVOT (
        SELECT *, booking_location IS NULL AS "Missing BookingLocation",
               product IS NULL AS "Missing Product",
               event_date >= DATE '2026-01-01' AS "Future EventDate",
               amount_chf < 0 AS "Negative Amount",
               mandatory_fields_missing_count > 0 AS "Missing Mandatory Fields"
        FROM fact_events_raw
    ) ON COLUMNS(' ') INTO NAME issue VALUE failed
)
WHERE failed
