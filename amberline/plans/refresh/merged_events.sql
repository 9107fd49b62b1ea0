FROM {event_versions}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id DESC NULLS LAST) = 1
