"""Jobs that merge pending inbox files into stored tables and return the current result.

Run a job on a schedule with the same directories; each run resumes where the last ended or was interrupted.
Items can stay open indefinitely and closing one restates past months, so late data is always accepted and
there is no watermark. Results don't depend on how deliveries are split into files, or on their order.
Give each job its own output directory.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from amberline.functions.events import EXCEPTION_FLAGS
from amberline.operators import facts, quality, scoring, versions
from amberline.operators.exceptions import find_exceptions
from amberline.plans.book import RiskBook
from amberline.plans.refresh.merging import (
    MONTHLY_LAYOUT,
    IncrementalReport,
    append_unseen,
    initialize_fact_tables,
    merge_versions,
    apply_deltas_to_totals,
)
from amberline.schemas import (
    DEFAULT_CUTOFF,
    EVENT_FEED,
    GRAIN_KEYS,
    SLICE_KEYS,
    VOLUME,
    VOLUME_FEED,
)
from amberline.session import materialize, run_concurrently
from amberline.sources.store import Layout, Store
from amberline.sources.tables import InvalidInput
from amberline.streaming import totals
from amberline.streaming.inbox import FILES_PER_BATCH, Inbox

# The event columns that each job keeps as state between batches.
_RATE_INPUTS = ("event_id", "delivery_id", "event_type", "event_date", *SLICE_KEYS)
_COUNT_INPUTS = (*_RATE_INPUTS, "close_date", "severity", "amount_chf")
_EXCEPTION_INPUTS = (
    *_COUNT_INPUTS,
    "sla_days",
    "due_date",
    "mandatory_fields_missing_count",
)


def refresh_folder(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge incoming event and volume files into copies of the fact tables, and update KRIs and scores."""
    book = RiskBook(spark, data_dir, cutoff)
    store = Store(spark, output_dir)
    report = IncrementalReport(
        book, store, "kri_scores", partial(scoring.with_score, scorecard=book.scorecard)
    )
    report.start()
    inbox = Inbox(spark, inbox_dir, [EVENT_FEED, VOLUME_FEED], files_per_batch)
    inbox.drain(store, report.apply, progress_dir)
    return store.read(report.name)


def stream_volume_append(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated deliveries to a copy of the volume table and update the monthly totals."""
    table_name = "monthly_volume"
    with Store(spark, output_dir).publishing() as store:
        initialize_fact_tables(store, RiskBook(spark, data_dir), VOLUME)
        if table_name not in store:
            store.replace(
                table_name,
                totals.compute_volume_totals(store.read(VOLUME.name)),
                MONTHLY_LAYOUT,
            )

    def process_batch(batch: DataFrame) -> None:
        deltas = totals.compute_volume_totals(append_unseen(store, VOLUME.name, batch))
        store.upsert(
            table_name,
            apply_deltas_to_totals(store, table_name, deltas, GRAIN_KEYS),
            GRAIN_KEYS,
        )

    Inbox(spark, inbox_dir, [VOLUME_FEED], files_per_batch).drain(store, process_batch)
    return store.read(table_name)


def stream_event_counts(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain monthly counts of delivered events, retracting the contribution of superseded versions."""
    table_name = "monthly_event_counts"
    keys = [*GRAIN_KEYS, "event_type"]
    store = _open_store_at_cutoff(spark, output_dir, cutoff)

    def process_batch(batch: DataFrame) -> None:
        changes = merge_versions(store, "event_versions", batch.select(*_COUNT_INPUTS))
        deltas = totals.compute_event_count_deltas(changes, cutoff)
        counts = materialize(apply_deltas_to_totals(store, table_name, deltas, keys))
        store.upsert(table_name, counts.where("event_count > 0"), keys, touched=counts)

    Inbox(spark, inbox_dir, [EVENT_FEED], files_per_batch).drain(store, process_batch)
    return store.read(table_name)


def stream_exceptions(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the exceptions table as events are opened, corrected, closed and reopened.

    The only state needed for a delivered event is its latest delivery ID.
    """
    table_name = "exceptions"

    def select_exceptions(events: DataFrame) -> DataFrame:
        return find_exceptions(facts.clean_events(events, as_of), as_of).select(
            "event_id",
            "delivery_id",
            "event_type",
            *SLICE_KEYS,
            "age_days",
            *EXCEPTION_FLAGS,
        )

    with _open_store_at_cutoff(spark, output_dir, as_of).publishing() as store:
        if table_name not in store:
            initial_events = versions.with_null_delivery_id(
                RiskBook(spark, data_dir).raw_events
            )
            store.replace(
                table_name,
                select_exceptions(initial_events),
                Layout(order=["event_id"]),
            )

    def process_batch(batch: DataFrame) -> None:
        changes = merge_versions(
            store, "event_versions", batch.select("event_id", "delivery_id")
        )
        latest_events = (
            batch.select(*_EXCEPTION_INPUTS)
            .distinct()
            .join(changes, "delivery_id", "semi")
        )
        store.upsert(
            table_name, select_exceptions(latest_events), ["event_id"], touched=changes
        )

    Inbox(spark, inbox_dir, [EVENT_FEED], files_per_batch).drain(store, process_batch)
    return store.read(table_name)


def stream_dq_monitor(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Log each delivery that fails a data-quality rule, and count failures per arrival date.

    Processed deliveries are stored for deduplication, so a redelivered record is counted only once.
    """
    table_name = "daily_failures"
    keys = ["received_date", "source_system"]
    store = _open_store_at_cutoff(spark, output_dir, cutoff)

    def process_batch(batch: DataFrame) -> None:
        new_rows = append_unseen(store, "event_deliveries", batch)
        store.append("delivery_issues", quality.find_quality_issues(new_rows, cutoff))
        store.upsert(
            table_name,
            apply_deltas_to_totals(
                store, table_name, totals.count_daily_failures(new_rows, cutoff), keys
            ),
            keys,
        )

    Inbox(spark, inbox_dir, [EVENT_FEED], files_per_batch).drain(store, process_batch)
    return store.read(table_name)


def stream_incident_rate(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the incident rate and its traffic light per month and slice, using only the two feeds.

    Incidents that arrive before their volume are counted, and appear in the result once the volume arrives.
    """
    table_name = "incident_rate"
    light_expr = totals.incident_light_expr(RiskBook(spark, data_dir).thresholds)
    with _open_store_at_cutoff(spark, output_dir, cutoff).publishing() as store:
        if table_name in store and store.notes["light"] != light_expr:
            store.replace(
                table_name,
                totals.with_incident_rate(store.read(table_name), light_expr),
            )
        store.notes["light"] = light_expr

    def process_batch(event_batch: DataFrame, volume_batch: DataFrame) -> None:
        changes, volume = run_concurrently(
            spark,
            partial(
                merge_versions,
                store,
                "event_versions",
                event_batch.select(*_RATE_INPUTS),
            ),
            partial(append_unseen, store, "volume_deliveries", volume_batch),
        )
        deltas = totals.compute_incident_rate_deltas(changes, volume, cutoff)
        rates = totals.with_incident_rate(
            apply_deltas_to_totals(store, table_name, deltas, GRAIN_KEYS), light_expr
        )
        store.upsert(table_name, rates, GRAIN_KEYS)

    Inbox(spark, inbox_dir, [EVENT_FEED, VOLUME_FEED], files_per_batch).drain(
        store, process_batch
    )
    return store.read(table_name).where("volume_rows > 0").drop("volume_rows")


def _open_store_at_cutoff(
    spark: SparkSession, output_dir: str | None, cutoff: date
) -> Store:
    """Open a store and validate its cutoff, since totals built for one cutoff can't be reused for another."""
    with Store(spark, output_dir).publishing() as store:
        if store.notes.setdefault("cutoff", cutoff.isoformat()) != cutoff.isoformat():
            raise InvalidInput(
                f"{output_dir} was built for {store.notes['cutoff']}; use a new folder"
            )
    return store
