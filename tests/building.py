"""Builders for small test tables. All names and figures are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from amberline import schemas
from amberline.schemas import TableSpec

ALL_TABLES = (
    *schemas.STAR_SCHEMA,
    schemas.THRESHOLD_HISTORY,
    schemas.EVENT_FEED,
    schemas.VOLUME_FEED,
    schemas.INBOX_LINES,
    schemas.AFFILIATE_KRIS,
    schemas.LOSSES,
)
DEFAULT_SLICE = {
    "region": "North",
    "booking_location": "Harbour",
    "team": "Payments",
    "product": "Loans",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}


def event(
    event_id: str | None, event_date: str | date | None = "2025-01-10", **overrides
) -> dict:
    return (
        {"event_id": event_id, "event_type": "Incident", "event_date": event_date}
        | DEFAULT_SLICE
        | overrides
    )


def volume(
    day: str | None = "2025-01-10",
    transactions: int = 1000,
    clients: int = 100,
    **overrides,
) -> dict:
    return (
        {"date": day, "transactions_count": transactions, "clients_count": clients}
        | DEFAULT_SLICE
        | overrides
    )


def make_delivery(delivery_id: int, row: dict) -> dict:
    received_at = datetime(2025, 10, 1, tzinfo=UTC) + timedelta(hours=delivery_id)
    return {
        "delivery_id": delivery_id,
        "file_name": "sent.csv",
        "received_at": received_at,
    } | row


def make_calendar(start_date: str, end_date: str) -> list[dict]:
    start = date.fromisoformat(start_date)
    return [
        {"date": start + timedelta(n)}
        for n in range((date.fromisoformat(end_date) - start).days + 1)
    ]


def thresholds(greenmax: float = 0.0, ambermax: float = 2.0) -> list[dict]:
    bounds = {"greenmax": greenmax, "ambermax": ambermax, "weight": "0.1"}
    return [{"kri_id": f"KRI_{n:02}"} | bounds for n in range(1, 14)]


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Missing columns are null; dates and decimals may be strings."""

    def cast_value(value: object, dtype: str) -> object:
        if isinstance(value, str) and dtype != "string":
            return date.fromisoformat(value) if dtype == "date" else Decimal(value)
        return value

    return pa.table(
        {
            name: pa.array(
                [cast_value(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in spec.columns.items()
        }
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables are empty unless their rows are provided."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def to_csv_line(spec: TableSpec, row: dict) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(row.get(name)) for name in spec.columns)


def write_csv_file(path: Path, spec: TableSpec, rows: list[dict | str]) -> None:
    """Write a CSV file whose header differs from the schema's column names. String rows are written verbatim."""
    header = ",".join(f"Field{n}" for n in range(len(spec.columns)))
    lines = (row if isinstance(row, str) else to_csv_line(spec, row) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in (header, *lines)).encode())
