WITH versions AS (
    SELECT delivery_id, struct_pack(*COLUMNS(* EXCLUDE (delivery_id))) AS version FROM {event_versions}
),
changes AS (
    FROM versions
    QUALIFY version IS DISTINCT FROM
        lag(version) OVER (PARTITION BY version.event_id ORDER BY delivery_id NULLS FIRST)
)
SELECT version.*, CAST(row_number() OVER in_order AS INT) AS version_no,
       delivery_id AS from_delivery_id, lead(delivery_id) OVER in_order AS to_delivery_id,
       lead(delivery_id) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY version.event_id ORDER BY delivery_id NULLS FIRST)
