"""Test that streaming jobs match batch results regardless of file splits, arrival order and restarts."""

import os
import time
from datetime import date
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from amberline.folder import Folder
from amberline.functions.events import EXCEPTION_FLAGS
from amberline.functions.indicators import INCIDENT_RATE
from amberline.operators import facts, quality, scoring
from amberline.operators.exceptions import find_exceptions
from amberline.plans.book import RiskBook
from amberline.plans.refresh.merging import MISSING_ID_TABLE
from amberline.schemas import (
    DEFAULT_CUTOFF,
    EVENT_FEED,
    EVENTS,
    GRAIN_KEYS,
    VOLUME,
    VOLUME_FEED,
)
from amberline.sources.store import Store
from amberline.sources.tables import InvalidInput
from amberline.streaming import jobs, totals
from amberline.streaming.inbox import MALFORMED_TABLE
from tests.awkward import generate_edge_case_tables
from tests.building import (
    to_csv_line,
    make_delivery,
    event,
    make_df,
    thresholds,
    volume,
    write_csv_file,
    write_tables,
)
from tests.comparing import assert_same_rows

TABLES = generate_edge_case_tables(seed=1)
DELIVERIES_BY_FEED = {
    feed: [
        row
        for _, row in sorted({row["delivery_id"]: row for row in TABLES[feed]}.items())
    ]
    for feed in ("event_feed", "volume_feed")
}


@pytest.fixture
def merged_book(spark, tmp_path):
    """Return a factory for the expected RiskBook, with all deliveries merged in plain Python."""

    def build(with_stored: bool) -> RiskBook:
        stored_tables = (
            TABLES if with_stored else {"fact_events_raw": [], "fact_volume_daily": []}
        )
        events = {
            row["event_id"]: row
            for row in stored_tables["fact_events_raw"]
            + DELIVERIES_BY_FEED["event_feed"]
        }
        merged_tables = {
            "fact_events_raw": [
                row for event_id, row in events.items() if event_id is not None
            ],
            "fact_volume_daily": stored_tables["fact_volume_daily"]
            + DELIVERIES_BY_FEED["volume_feed"],
        }
        return RiskBook(
            spark, write_tables(tmp_path / "merged", **TABLES | merged_tables)
        )

    return build


@pytest.fixture
def folders(tmp_path) -> dict[str, str]:
    for feed in (EVENT_FEED, VOLUME_FEED):
        (tmp_path / "inbox" / feed.name).mkdir(parents=True)
    return {"inbox_dir": str(tmp_path / "inbox"), "output_dir": str(tmp_path / "out")}


@pytest.fixture
def run_with_stops(spark, tmp_path, folders, monkeypatch):
    """Return a runner that delivers the shuffled feeds in two batches and restarts the job after failures.

    One failure is injected just before a batch is published, and one just after.
    """
    original_create_text = Folder.create_text

    def make_failing_create_text(fail_after_publish: bool):
        def failing_create_text(folder: Folder, name: str, text: str) -> None:
            is_batch_commit = '"batch"' in text
            if fail_after_publish or not is_batch_commit:
                original_create_text(folder, name, text)
            if is_batch_commit:
                raise ConnectionError("stopped by the test")

        return failing_create_text

    def run(job, **job_kwargs):
        for batch_index, fail_after_publish in enumerate((False, True)):
            for feed in (EVENT_FEED, VOLUME_FEED):
                write_csv_file(
                    tmp_path / f"inbox/{feed.name}/{batch_index}.csv",
                    feed,
                    TABLES[feed.name][batch_index::2],
                )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="by the test"
            ):
                patch.setattr(
                    Folder, "create_text", make_failing_create_text(fail_after_publish)
                )
                job(spark, **folders, **job_kwargs)
        return job(spark, **folders, **job_kwargs), Store(spark, folders["output_dir"])

    return run


def assert_columns_match(actual_df, expected_df, columns=None) -> None:
    columns = columns or expected_df.columns
    assert_same_rows(
        actual_df.select(*columns).collect(), expected_df.select(*columns).collect()
    )


def test_folder_refresh(run_with_stops, merged_book, awkward_dir, tmp_path):
    progress_dir = str(tmp_path / "progress")
    result_df, store = run_with_stops(
        jobs.refresh_folder, data_dir=awkward_dir, progress_dir=progress_dir
    )
    book = merged_book(with_stored=True)
    assert_columns_match(result_df, scoring.with_score(book.kris, book.scorecard))
    assert store.read(MISSING_ID_TABLE).count() == sum(
        row["event_id"] is None for row in DELIVERIES_BY_FEED["event_feed"]
    )


def test_volume_append(run_with_stops, merged_book, awkward_dir):
    result_df, store = run_with_stops(jobs.stream_volume_append, data_dir=awkward_dir)
    book = merged_book(with_stored=True)
    assert_columns_match(result_df, facts.aggregate_monthly_volume(book.volume))
    assert_columns_match(store.read(VOLUME.name), book.volume)
    assert sum(row.added_rows for row in result_df.collect()) == len(
        DELIVERIES_BY_FEED["volume_feed"]
    )


def test_event_counts(run_with_stops, merged_book):
    result_df, _ = run_with_stops(jobs.stream_event_counts)
    expected_df = facts.aggregate_monthly_events(merged_book(with_stored=False).events)
    assert_columns_match(
        result_df, expected_df, result_df.drop("unclosed_count").columns
    )


def test_exceptions(run_with_stops, merged_book, awkward_dir):
    result_df, _ = run_with_stops(jobs.stream_exceptions, data_dir=awkward_dir)
    expected_df = find_exceptions(merged_book(with_stored=True).events)
    assert_columns_match(
        result_df, expected_df, ["event_id", "age_days", *EXCEPTION_FLAGS]
    )


def test_quality_monitor(spark, run_with_stops):
    result_df, store = run_with_stops(jobs.stream_dq_monitor)
    deliveries_df = make_df(spark, EVENT_FEED, DELIVERIES_BY_FEED["event_feed"])
    assert_columns_match(
        result_df, totals.count_daily_failures(deliveries_df, DEFAULT_CUTOFF)
    )
    assert_columns_match(
        store.read("delivery_issues"), quality.find_quality_issues(deliveries_df)
    )


def test_incident_rate(run_with_stops, merged_book, awkward_dir):
    result_df, _ = run_with_stops(jobs.stream_incident_rate, data_dir=awkward_dir)
    kris_df = merged_book(with_stored=False).kris
    assert_columns_match(
        result_df,
        kris_df.withColumnRenamed(INCIDENT_RATE.column, "value"),
        [*GRAIN_KEYS, "value"],
    )


def test_incident_rate_requires_volume_and_uses_updated_thresholds(
    spark, tmp_path, folders
):
    def collect_rates(ambermax: float) -> list:
        data_dir = write_tables(
            tmp_path / str(ambermax), kri_thresholds=thresholds(0.0, ambermax)
        )
        return [
            row[-3:]
            for row in jobs.stream_incident_rate(spark, data_dir, **folders).collect()
        ]

    write_csv_file(
        tmp_path / "inbox/event_feed/1.csv", EVENT_FEED, [make_delivery(1, event("E1"))]
    )
    assert collect_rates(3.0) == []
    write_csv_file(
        tmp_path / "inbox/volume_feed/1.csv", VOLUME_FEED, [make_delivery(1, volume())]
    )
    assert collect_rates(2.0) == [(1, 1.0, "Amber")]
    assert collect_rates(0.5) == [(1, 1.0, "Red")]


def test_empty_inbox_and_malformed_records_do_not_block_stream(
    spark, tmp_path, folders
):
    assert jobs.stream_event_counts(spark, **folders).collect() == []
    # The malformed records are synthetic test data.
    malformed_records = [
        "cut,off",
        event("unnumbered"),
        make_delivery(1, event("E1", "2025-02-30")),
    ]
    write_csv_file(
        tmp_path / "inbox/event_feed/1.csv",
        EVENT_FEED,
        [*malformed_records, make_delivery(2, event("E2"))],
    )
    assert [
        row.event_count for row in jobs.stream_event_counts(spark, **folders).collect()
    ] == [1]
    assert Store(spark, folders["output_dir"]).read(MALFORMED_TABLE).count() == 3
    with pytest.raises(InvalidInput, match="new folder"):
        jobs.stream_event_counts(spark, **folders, cutoff=date(2026, 1, 31))


@pytest.mark.parametrize("job", [jobs.refresh_folder, jobs.stream_exceptions])
def test_unterminated_quote_quarantines_only_truncated_record(
    spark, tmp_path, folders, empty_dir, job
):
    notes = ["plain", "a, b", "two\nlines"]
    valid = [
        make_delivery(n, event(f"E{n}", severity="High", root_cause=notes[n % 3]))
        for n in range(9)
    ]
    # The truncated record is synthetic test data.
    truncated = to_csv_line(
        EVENT_FEED, make_delivery(99, event("cut", root_cause="it ends, here"))
    ).partition(" here")[0]
    write_csv_file(
        tmp_path / "inbox/event_feed/day [1].csv",
        EVENT_FEED,
        [*valid[:2], truncated, *valid[2:]],
    )
    job(spark, empty_dir, **folders)
    store = Store(spark, folders["output_dir"])
    assert (
        store.read(EVENTS.name if EVENTS.name in store else "exceptions").count() == 9
    )
    (quarantined,) = store.read(MALFORMED_TABLE).collect()
    assert (
        unquote(quarantined.source_file).endswith("day [1].csv"),
        quarantined.source_line,
        quarantined.malformed,
    ) == (True, 4, truncated)


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, folders):
    def ingest_and_count(delivery_id: int, mtime: float) -> int:
        file = tmp_path / f"inbox/event_feed/{delivery_id}.csv"
        write_csv_file(
            file, EVENT_FEED, [make_delivery(delivery_id, event(f"E{delivery_id}"))]
        )
        os.utime(file, (mtime, mtime))
        return jobs.stream_event_counts(spark, **folders).first().event_count

    assert ingest_and_count(1, time.time()) == 1
    assert ingest_and_count(2, time.time() - 400 * 86_400) == 2


def test_reprocessing_with_new_checkpoint_is_idempotent(
    spark, tmp_path, folders, empty_dir
):
    write_csv_file(
        tmp_path / "inbox/event_feed/1.csv", EVENT_FEED, [make_delivery(1, event("E1"))]
    )
    write_csv_file(
        tmp_path / "inbox/volume_feed/1.csv", VOLUME_FEED, [make_delivery(1, volume())]
    )
    for attempt in ("first", "second"):
        result_df = jobs.refresh_folder(
            spark, empty_dir, **folders, progress_dir=str(tmp_path / attempt)
        )
        assert [row[INCIDENT_RATE.column] for row in result_df.collect()] == [1.0]
    assert Store(spark, folders["output_dir"]).read(VOLUME.name).count() == 1
