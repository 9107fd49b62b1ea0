"""The data model: reporting keys and the schema of every input table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

# A slice is the smallest business unit used in reporting. The grain is one row per slice and month.
SLICE_KEYS = ("region", "booking_location", "team", "product")
GRAIN_KEYS = ("year_month", *SLICE_KEYS)

DEFAULT_CUTOFF = date(2025, 12, 31)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, with columns and their SQL types listed in CSV field order."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    date_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


EVENTS = TableSpec(
    "fact_events_raw",
    {
        "event_id": "string",
        "event_type": "string",
        "event_date": "date",
        "close_date": "date",
        "status": "string",
        "booking_location": "string",
        "region": "string",
        "team": "string",
        "product": "string",
        "severity": "string",
        "root_cause": "string",
        "amount_chf": "decimal(18,2)",
        "is_repeat": "int",
        "mandatory_fields_missing_count": "int",
        "sla_days": "int",
        "due_date": "date",
        "is_substantiated": "int",
        "client_segment": "string",
        "source_system": "string",
    },
    key="event_id",
    date_column="event_date",
)

VOLUME = TableSpec(
    "fact_volume_daily",
    {
        "date": "date",
        "booking_location": "string",
        "region": "string",
        "team": "string",
        "product": "string",
        "transactions_count": "int",
        "clients_count": "int",
    },
    date_column="date",
)

CALENDAR = TableSpec(
    "dim_date",
    {
        "date": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "string",
        "week": "int",
    },
    key="date",
)

LOCATIONS = TableSpec(
    "dim_booking_location",
    {"booking_location": "string", "region": "string"},
    key="booking_location",
)
TEAMS = TableSpec("dim_team", {"team": "string"}, key="team")
PRODUCTS = TableSpec("dim_product", {"product": "string"}, key="product")

THRESHOLDS = TableSpec(
    "kri_thresholds",
    {
        "kri_id": "string",
        "kri_name": "string",
        "frequency": "string",
        "source_tables": "string",
        "direction": "string",
        "greenmax": "double",
        "ambermax": "double",
        "weight": "decimal(9,4)",
        "unit": "string",
    },
    key="kri_id",
)

STAR_SCHEMA = (EVENTS, VOLUME, CALENDAR, LOCATIONS, TEAMS, PRODUCTS, THRESHOLDS)

THRESHOLD_HISTORY = TableSpec(
    "kri_threshold_history",
    {
        "version_id": "bigint",
        "kri_id": "string",
        "valid_from": "date",
        "greenmax": "double",
        "ambermax": "double",
        "weight": "decimal(9,4)",
    },
    key="version_id",
)

# Ledger postings for events: positive for a loss, negative for a recovery.
LOSSES = TableSpec(
    "event_losses",
    {
        "posting_id": "bigint",
        "event_id": "string",
        "posted_date": "date",
        "loss_chf": "decimal(18,2)",
    },
    key="posting_id",
)

# A higher delivery_id is newer, and rows with the same delivery_id are duplicates.
_DELIVERY_COLUMNS = {
    "delivery_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
}
EVENT_FEED = TableSpec("event_feed", {**_DELIVERY_COLUMNS, **EVENTS.columns})
VOLUME_FEED = TableSpec("volume_feed", {**_DELIVERY_COLUMNS, **VOLUME.columns})

INBOX_LINES = TableSpec(
    "inbox_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "layout": "string",
        "line_no": "int",
        "line_text": "string",
    },
    key="line_id",
)

_GRAIN_COLUMNS = {"year_month": "date", **dict.fromkeys(SLICE_KEYS, "string")}
AFFILIATE_KRIS = TableSpec(
    "affiliate_kris",
    {**_GRAIN_COLUMNS, **{f"kri_{n:02}": "double" for n in range(1, 14)}},
)
LONG_KRIS = TableSpec(
    "kri_long", {**_GRAIN_COLUMNS, "kri_id": "string", "value": "double"}
)
