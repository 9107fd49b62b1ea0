"""Test jobs against hand-calculated results for a small synthetic dataset covering one quarter."""

from datetime import date

import pytest

from amberline.catalog import JOBS
from amberline.functions.events import EXCEPTION_FLAGS
from amberline.operators.dimensions import build_calendar
from tests.building import make_calendar, event, volume, write_tables

CUTOFF = date(2025, 3, 31)
IDLE_LOCATION = {"booking_location": "Idle"}

# (greenmax, ambermax, weight) for KRI_01 to KRI_13. The weights sum to 1.25.
BOUNDS = [
    (0.1, 0.3, "0.20"),
    (0.0, 60.0, "0.10"),
    (0.0, 7.0, "0.10"),
    (0.0, 8.0, "0.05"),
    (0.2, 1.0, "0.10"),
    (1 / 57 * 10_000, 400.0, "0.10"),
    (0.0, 45.0, "0.10"),
    (0.0, 20.0, "0.15"),
    (0.1, 0.5, "0.10"),
    (0.1, 0.25, "0.05"),
    (0.0, 0.1, "0.05"),
    (0.25, 0.4, "0.05"),
    (5.0, 18.0, "0.10"),
]


def make_closed_event(
    event_id: str, kind: str, event_date: str, close_date: str | None, **overrides
) -> dict:
    return event(
        event_id,
        event_date,
        event_type=kind,
        close_date=close_date,
        status="Closed",
        **overrides,
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    events = [
        event("thirty days old in January", "2025-01-01", severity="High", sla_days=10),
        make_closed_event(
            "closed on a month end", "Incident", "2025-01-21", "2025-01-31", sla_days=5
        ),
        make_closed_event(
            "begun on a month end", "Incident", "2025-01-31", "2025-03-01", sla_days=28
        ),
        make_closed_event(
            "refunded",
            "Complaint",
            "2025-02-05",
            "2025-02-06",
            amount_chf="-50",
            is_substantiated=1,
        ),
        make_closed_event(
            "closed without a date",
            "Complaint",
            "2025-02-07",
            None,
            amount_chf="250000",
        ),
        event(
            "due on a month end",
            "2025-02-10",
            event_type="Overdue Task",
            amount_chf="250000.01",
            mandatory_fields_missing_count=2,
            sla_days=60,
            due_date="2025-02-28",
        ),
        make_closed_event(
            "late once",
            "KYC Review Overdue",
            "2025-02-01",
            "2025-03-15",
            sla_days=20,
            due_date="2025-02-27",
        ),
        make_closed_event(
            "closed before it began",
            "Processing Error",
            "2025-03-10",
            "2025-02-20",
            sla_days=5,
        ),
        event(
            "on the cutoff",
            "2025-03-31",
            event_type="High-Risk Transaction",
            severity="Critical",
        ),
        make_closed_event(
            "closed at once", "Reconciliation Break", "2025-03-03", "2025-03-03"
        ),
        make_closed_event(
            "severe but closed",
            "Limit Breach",
            "2025-03-04",
            "2025-03-05",
            severity="High",
        ),
        make_closed_event(
            "about data", "Data Quality Issue", "2025-03-05", "2025-03-06"
        ),
        event("unplaced", "2025-01-05", booking_location=None, product=None),
        event("in the future", "2025-04-01"),
        event("undated", None),
        make_closed_event(
            "zero volume", "Incident", "2025-01-05", "2025-01-09", **IDLE_LOCATION
        ),
        make_closed_event(
            "no volume",
            "Incident",
            "2025-01-05",
            "2025-01-06",
            booking_location="Silent",
        ),
        make_closed_event(
            "no region", "Incident", "2025-01-05", "2025-01-06", region=None
        ),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        fact_events_raw=events,
        fact_volume_daily=[
            volume("2025-01-10", 600, 20),
            volume("2025-01-20", 400, 37),
            volume("2025-02-10", 2000, 100),
            volume("2025-03-10", 4000, 200),
            volume("2025-01-10", 0, 0, **IDLE_LOCATION),
        ],
        dim_date=make_calendar("2025-01-01", "2025-03-31"),
        kri_thresholds=[
            {
                "kri_id": f"KRI_{n:02}",
                "greenmax": green_max,
                "ambermax": amber_max,
                "weight": weight,
            }
            for n, (green_max, amber_max, weight) in enumerate(BOUNDS, start=1)
        ],
    )
    return lambda job_name, date_param="cutoff": JOBS[job_name](
        spark, data_dir, **{date_param: CUTOFF}
    ).collect()


def test_cleaning_drops_only_events_with_missing_keys_or_invalid_dates(run):
    clean_ids = {row.event_id for row in run("events_clean")}
    assert len(clean_ids) == 15
    assert not clean_ids & {"unplaced", "in the future", "undated"}


def test_open_events_at_each_month_end(run):
    rows = run("open_events")
    always_open_id = "thirty days old in January"
    assert [
        {row.event_id for row in rows if row.month_end.month == month}
        for month in (1, 2, 3)
    ] == [
        {always_open_id, "begun on a month end"},
        {
            always_open_id,
            "begun on a month end",
            "closed without a date",
            "due on a month end",
            "late once",
        },
        {
            always_open_id,
            "closed without a date",
            "due on a month end",
            "on the cutoff",
        },
    ]


def test_kri_values_and_traffic_lights(run):
    grades = {
        (row.booking_location, row.year_month.month, int(row.kri_id[-2:])): (
            row.value,
            row.traffic_light,
        )
        for row in run("kri_graded")
    }
    assert len(grades) == 4 * 13
    assert {key: grade for key, grade in grades.items() if grade != (0, "Green")} == {
        ("Harbour", 1, 1): (3, "Red"),
        ("Harbour", 1, 6): (1 / 57 * 10_000, "Green"),
        ("Harbour", 1, 13): (19.5, "Red"),
        ("Harbour", 2, 2): (100, "Red"),
        ("Harbour", 2, 3): (200, "Red"),
        ("Harbour", 2, 4): (100, "Red"),
        ("Harbour", 2, 6): (200, "Amber"),
        ("Harbour", 2, 8): (100, "Red"),
        ("Harbour", 3, 2): (50, "Amber"),
        ("Harbour", 3, 5): (0.25, "Amber"),
        ("Harbour", 3, 6): (50, "Green"),
        ("Harbour", 3, 7): (50, "Red"),
        ("Harbour", 3, 9): (0.25, "Amber"),
        ("Harbour", 3, 10): (0.25, "Amber"),
        ("Harbour", 3, 11): (0.25, "Red"),
        ("Harbour", 3, 12): (0.25, "Green"),
        ("Idle", 1, 13): (4, "Green"),
    }


def test_scores_are_normalized_by_total_weight(run):
    scores = {
        (row.booking_location, row.year_month.month): row.risk_score
        for row in run("risk_score")
    }
    assert scores == {
        ("Harbour", 1): 24,
        ("Harbour", 2): 36,
        ("Harbour", 3): 26,
        ("Idle", 1): 0,
    }


def test_top_drivers_break_ties_by_kri_id(run):
    february_drivers = sorted(
        (row.driver_rank, row.kri_id)
        for row in run("top_drivers")
        if row.year_month.month == 2
    )
    assert february_drivers == [(1, "KRI_08"), (2, "KRI_02"), (3, "KRI_03")]


def test_quarterly_kri_sums_counts_instead_of_averaging_rates(run):
    (quarterly_row,) = (
        row for row in run("kri_quarterly") if row.booking_location == "Harbour"
    )
    assert quarterly_row.kri_01_incident_rate_per_1k_txn == 3 / 7000 * 1000


def test_each_quality_rule_flags_one_event(run):
    assert [row.cnt for row in run("dq_summary")] == [1] * 5
    assert run("dq_raw_vs_clean") == [(18, 15, 3, 2, 1)]


def test_exceptions_have_expected_flags(run):
    rows = run("exceptions", date_param="as_of")
    assert {
        row.event_id: [flag for flag in EXCEPTION_FLAGS if row[flag]] for row in rows
    } == {
        "thirty days old in January": ["over_sla", "high_severity"],
        "due on a month end": ["overdue_task", "missing_fields", "high_amount"],
        "on the cutoff": ["high_severity"],
    }


def test_events_without_volume_are_reported_with_reason(run):
    reasons = {row.booking_location: row.reason for row in run("events_without_volume")}
    assert reasons == {
        "Harbour": "null_key",
        "Silent": "no_volume",
        "Idle": "no_denominator",
    }


def test_calendar_pairs_iso_week_with_calendar_year(spark):
    assert build_calendar(spark, date(2025, 12, 28), date(2025, 12, 29)).collect() == [
        (date(2025, 12, 28), 2025, 12, "Dec", "2025Q4", 52),
        (date(2025, 12, 29), 2025, 12, "Dec", "2025Q4", 1),
    ]
