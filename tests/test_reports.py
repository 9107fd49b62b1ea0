"""Report tests using inputs small enough to verify by hand. The malformed records are synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from amberline.catalog import JOBS
from amberline.cli import main
from amberline.operators import indicators
from amberline.schemas import (
    AFFILIATE_KRIS,
    CALENDAR,
    EVENTS,
    LONG_KRIS,
    THRESHOLDS,
    VOLUME,
)
from amberline.sources.store import Layout, Store
from amberline.sources.tables import InvalidInput, TableReader
from tests.awkward import generate_edge_case_tables
from tests.building import (
    DEFAULT_SLICE,
    event,
    make_df,
    thresholds,
    volume,
    write_csv_file,
    write_tables,
)
from tests.comparing import assert_same_rows


def test_event_spikes_flags_outage_but_not_steady_new_location(spark, tmp_path):
    days = [str(date(2025, 3, 1) + timedelta(n)) for n in range(30)]
    events = [event(f"{day}/{n}", day) for day in days for n in range(80)]
    events += [event(f"outage {n}", days[20], root_cause="Outage") for n in range(100)]
    events += [event("placeholder", "1970-01-01"), event("stray", "2025-02-05")]
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=events,
        fact_volume_daily=[volume(day) for day in days],
    )
    assert JOBS["event_spikes"](spark, data_dir).collect() == [
        ("Harbour", date(2025, 3, 21), 180, 20, 80, "Outage", 100)
    ]


def test_reports_missing_and_duplicate_affiliate_submissions(spark, tmp_path):
    values = {f"kri_{n:02}": 1.0 for n in range(1, 14)}
    submissions = [
        DEFAULT_SLICE | values | {"year_month": f"2025-{month:02}-01"}
        for month in (1, 2, 2, 4)
    ]
    df = JOBS["dq_affiliate_submissions"](
        spark, write_tables(tmp_path, affiliate_kris=submissions), date(2025, 7, 15)
    )
    assert {row.year_month.month: row.submission_count for row in df.collect()} == {
        2: 2,
        3: 0,
        5: 0,
        6: 0,
    }


def test_single_complaint_with_flag_value_two_gives_borderline_grade(spark, tmp_path):
    flags = {
        "lone": ("2025-01-10", 2),
        "first": ("2025-02-10", 1),
        "second": ("2025-02-11", 1),
    }
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=[
            event(k, day, event_type="Complaint", is_substantiated=n)
            for k, (day, n) in flags.items()
        ],
        fact_volume_daily=[volume("2025-01-10"), volume("2025-02-10")],
        kri_thresholds=thresholds(),
    )
    (row,) = (
        JOBS["fragile_lights"](spark, data_dir).where("kri_id = 'KRI_04'").collect()
    )
    assert (
        row.year_month.month,
        row.numerator,
        row.traffic_light,
        row.light_without,
    ) == (1, 2, "Red", "Green")


def test_backtest_compares_losses_after_amber_and_green_months(spark, tmp_path):
    postings = [
        ("error", "500"),
        ("error", "-100"),
        ("late", "100"),
        ("unknown", "7"),
        ("warning", "9"),
    ]
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=[
            event("warning", "2025-08-10"),
            event("error", "2025-09-10", event_type="Near Miss"),
            event("late", "2025-11-10", event_type="Near Miss"),
        ],
        fact_volume_daily=[volume(f"2025-{month:02}-10") for month in range(8, 13)],
        event_losses=[
            {"event_id": event_id, "loss_chf": loss} for event_id, loss in postings
        ],
        kri_thresholds=thresholds(),
    )
    assert_same_rows(
        JOBS["light_loss_backtest"](spark, data_dir)
        .where("kri_id = 'KRI_01'")
        .drop("kri_id")
        .collect(),
        [
            ("Amber", 1, 1, Decimal("500.00"), 3000, 500 / 3, 5.0),
            ("Green", 1, 1, Decimal("100.00"), 3000, 100 / 3, 1.0),
        ],
    )


def test_period_reports_prune_partitions_and_publish_separate_tables(
    spark, tmp_path, awkward_dir
):
    store_dir = tmp_path / "stored"
    output_dir = str(tmp_path / "out")
    with Store(spark, str(store_dir)).publishing() as store:
        for spec in (EVENTS, VOLUME, CALENDAR, THRESHOLDS):
            store.replace(
                spec.name, TableReader(spark, awkward_dir).read(spec), Layout.of(spec)
            )
    for spec, month in ((VOLUME, "03"), (VOLUME, "07"), (EVENTS, "07")):
        next(
            (store_dir / spec.name).rglob(f"_month=2025-{month}-01/*.parquet")
        ).write_text("spoilt by the test")
    periods = (
        (date(2025, 4, 20), date(2025, 4, 20)),
        (date(2025, 5, 1), date(2025, 6, 1)),
    )
    rows = [
        row
        for period in periods
        for row in JOBS["period_report"](
            spark, str(store_dir), output_dir, *period
        ).collect()
    ]
    assert_same_rows(rows, JOBS["period_report"](spark, awkward_dir).collect())
    assert Store(spark, output_dir).names == [
        "period_report_2025-04_2025-04",
        "period_report_2025-05_2025-06",
    ]


@pytest.mark.parametrize(
    ("layout", "spec"), [("wide", AFFILIATE_KRIS), ("long", LONG_KRIS)]
)
def test_cli_csv_scores_match_table_scores(spark, tmp_path, awkward_dir, layout, spec):
    tables = generate_edge_case_tables(seed=1)
    output_dir = str(tmp_path / "out")
    rows = tables[AFFILIATE_KRIS.name]
    if layout == "long":
        rows = [
            row.asDict()
            for row in indicators.to_long(
                make_df(spark, AFFILIATE_KRIS, rows)
            ).collect()
        ]
    write_csv_file(tmp_path / "kris/1.csv", spec, ['2025-01-01,"cut', *rows[:50]])
    write_csv_file(tmp_path / "kris/2.csv", spec, rows[50:])
    write_csv_file(tmp_path / "bounds.csv", THRESHOLDS, tables[THRESHOLDS.name])
    file_args = [
        "--kri-files",
        str(tmp_path / "kris"),
        "--thresholds-file",
        str(tmp_path / "bounds.csv"),
    ]
    assert (
        main(
            [
                "score_csv_files",
                *file_args,
                "--layout",
                layout,
                "--output-dir",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    scores_df = Store(spark, output_dir).read("score_csv_files").drop("amber_count")
    assert_same_rows(
        scores_df.collect(), JOBS["score_precomputed"](spark, awkward_dir).collect()
    )
    (rejected,) = Store(spark, output_dir).read("malformed_kris").collect()
    assert (Path(rejected.source_file).name, rejected.source_line) == ("1.csv", 2)


@pytest.mark.parametrize(
    ("extra", "message"),
    [("KRI_14,cut", "malformed"), ({"kri_id": "KRI_01"}, "twice"), ({}, "null key")],
)
def test_rejects_invalid_thresholds_file(spark, tmp_path, extra, message):
    write_csv_file(tmp_path / "bounds.csv", THRESHOLDS, [*thresholds(), extra])
    with pytest.raises(InvalidInput, match=message):
        JOBS["score_csv_files"](
            spark, str(tmp_path), "wide", str(tmp_path / "bounds.csv")
        )
