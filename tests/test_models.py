"""Tests that models beat naive baselines on held-out data, avoid target leakage and handle edge cases."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from amberline.catalog import JOBS
from amberline.models import benchmarks, forecast, outcomes, peers
from amberline.models.classifier import with_predicted_probability
from amberline.plans.book import RiskBook
from amberline.schemas import GRAIN_KEYS, SLICE_KEYS
from amberline.session import settings
from amberline.sources.store import Store
from tests.building import make_calendar, event, thresholds, volume, write_tables
from tests.comparing import assert_same_rows

SPLIT = outcomes.DEFAULT_SPLIT_DATE


def mean_squared_error(pdf, label_col: str, prediction) -> float:
    labeled = pdf.dropna(subset=label_col)
    return (
        (
            labeled[label_col].astype(float)
            - (labeled[prediction] if isinstance(prediction, str) else prediction)
        )
        ** 2
    ).mean()


def assert_totals_agree(fitted) -> None:
    assert np.isfinite(fitted.expected_incidents).all()
    for key in ("booking_location", "team", "product", "year_month"):
        totals = fitted.groupby(key)[["incidents", "expected_incidents"]].sum()
        assert list(totals.expected_incidents) == pytest.approx(
            list(totals.incidents), rel=0.001, abs=0.1
        )


@pytest.mark.parametrize(
    ("job", "outcome", "guess"),
    [
        ("sla_breach_model", "breached", "breach_probability"),
        ("complaint_outcome_model", "substantiated", "probability"),
    ],
)
def test_event_models_beat_constant_baseline(spark, medium_dir, job, outcome, guess):
    pdf = JOBS[job](spark, medium_dir).toPandas()
    base_rate = pdf[outcome].dropna().astype(float).mean()
    assert pdf.event_id.is_unique
    assert mean_squared_error(pdf, outcome, guess) < 0.9 * mean_squared_error(
        pdf, outcome, base_rate
    )


def test_classifier_learns_rare_predictive_category_in_high_cardinality_feature(spark):
    train_df = spark.range(12_004).selectExpr(
        "if(id < 4, 'rare', concat('note ', id % 300)) AS note",
        "id < 4 OR id div 300 % 5 = 0 AS upheld",
    )
    test_df = spark.sql("SELECT explode(array('rare', 'note 7', 'unseen')) AS note")
    probabilities = dict(
        with_predicted_probability(
            train_df, test_df, {"note": "note"}, "upheld"
        ).collect()
    )
    assert probabilities["rare"] > 1.5 * max(
        probabilities["note 7"], probabilities["unseen"]
    )


def test_red_model_beats_per_kri_base_rate(spark, medium_dir):
    pdf = JOBS["red_next_month_model"](spark, medium_dir).toPandas()
    pdf["share"] = (
        pdf.red_next_month.astype(float).groupby(pdf.kri_id).transform("mean")
    )
    errors = [
        mean_squared_error(pdf, "red_next_month", column)
        for column in ("red_probability", "share")
    ]
    assert errors[0] < 0.9 * errors[1]


def test_red_labels_come_from_next_calendar_month(spark, awkward_dir):
    is_red = {
        (row.year_month.month, *row[1:6]): row.traffic_light == "Red"
        for row in JOBS["kri_graded"](spark, awkward_dir)
        .where("year(year_month) = 2025")
        .collect()
    }
    rows = JOBS["red_next_month_model"](spark, awkward_dir).collect()
    assert len(rows) == sum(month >= SPLIT.month for month, *_ in is_red)
    assert all(
        row.red_next_month == is_red.get((row.year_month.month + 1, *row[1:6]))
        for row in rows
    )
    assert all(0 <= row.red_probability <= 1 for row in rows)


@pytest.mark.parametrize("model", [outcomes.sla_breaches, outcomes.complaint_outcomes])
def test_predictions_have_no_target_leakage(spark, awkward_dir, model):
    events_df = RiskBook(spark, awkward_dir).events
    outcome_cols = ("close_date", "status", "is_substantiated")
    masked_df = events_df.withColumns(
        {
            name: F.when(events_df.event_date < SPLIT, events_df[name])
            for name in outcome_cols
        }
    )
    predictions, masked_predictions = (
        [(row[0], row[2]) for row in model(df).collect()]
        for df in (events_df, masked_df)
    )
    assert predictions and all(0 <= probability <= 1 for _, probability in predictions)
    assert_same_rows(masked_predictions, predictions)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_expected_incidents_match_marginal_totals_and_are_log_linear(
    spark, request, folder
):
    fitted = JOBS["expected_incidents"](
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert_totals_agree(fitted)
    positive = fitted[fitted.expected_incidents > 0]
    keys = ("booking_location", "team", "product", "year_month")
    design = np.column_stack(
        [positive[key] == value for key in keys for value in positive[key].unique()]
    )
    log_rate = np.log(
        positive.expected_incidents / positive.transactions_count
    ).to_numpy()
    assert design @ np.linalg.lstsq(design * 1.0, log_rate)[0] == pytest.approx(
        log_rate, abs=1e-6
    )


def test_expected_incidents_match_hand_computed_values(spark, tmp_path):
    slices = [
        {"booking_location": location, "team": team}
        for location in "AB"
        for team in "XY"
    ]
    events = [
        event(f"E{i}{n}", **dims)
        for i, dims in enumerate(slices)
        for n in range(1 + 2 * i)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=events,
        fact_volume_daily=[volume(**dims) for dims in slices],
    )
    fitted_df = benchmarks.expected_incidents(RiskBook(spark, data_dir).components)
    assert [
        row.expected_incidents for row in fitted_df.orderBy(*GRAIN_KEYS).collect()
    ] == pytest.approx([4 * 6 / 16, 4 * 10 / 16, 12 * 6 / 16, 12 * 10 / 16])


def test_peer_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    clusters = (
        JOBS["slice_clusters"](spark, medium_dir)
        .toPandas()
        .set_index(list(SLICE_KEYS))
        .sort_index()
    )
    graded = (
        JOBS["kri_graded"](spark, medium_dir).dropna(subset=list(GRAIN_KEYS)).toPandas()
    )
    profiles = (
        graded.pivot_table("points", list(SLICE_KEYS), "kri_id")
        .loc[clusters.index]
        .to_numpy()
    )
    labels = clusters.cluster_id.to_numpy()
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )

    book = RiskBook(spark, medium_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rerun_clusters = peers.cluster_peer_groups(
            book.kris.repartition(3), book.scorecard
        ).toPandas()
    assert rerun_clusters.set_index(list(SLICE_KEYS)).sort_index().equals(clusters)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, tmp_path, kinds):
    days = [f"2025-{month:02}-10" for month in range(1, 7)]
    incident_months = {f"L{n}": n % kinds for n in range(10)}
    events = [
        event(loc + day, day, booking_location=loc)
        for loc, n in incident_months.items()
        for day in days[:n]
    ]
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=events,
        fact_volume_daily=[
            volume(day, booking_location=loc) for loc in incident_months for day in days
        ],
        kri_thresholds=thresholds(),
    )
    rows = JOBS["slice_clusters"](spark, data_dir).collect()
    assignments = {
        (incident_months[row.booking_location], row.cluster_id) for row in rows
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == kinds


def test_forecast_beats_naive_baseline_without_lookahead(spark, medium_dir):
    events_df = RiskBook(spark, medium_dir).events
    series_keys = ["booking_location", "event_type"]
    counts = (
        events_df.groupBy(*series_keys, F.trunc("event_date", "month"))
        .count()
        .collect()
    )
    actual = {tuple(row[:3]): row[3] for row in counts}
    rows = forecast.forecast_event_counts(events_df).collect()
    assert all(row.actual_count == actual.get(row[:3], 0) for row in rows)
    baseline_error = sum(
        abs(row.actual_count - actual.get((*row[:2], date(2025, 9, 1)), 0))
        for row in rows
    )
    assert (
        sum(abs(row.actual_count - row.forecast_count) for row in rows) < baseline_error
    )

    train_only_forecast_df = forecast.forecast_event_counts(
        events_df.where("event_date < '2025-10-01'")
    ).drop("actual_count")
    assert_same_rows(
        train_only_forecast_df.collect(),
        [(*row[:3], row.forecast_count) for row in rows],
    )


def test_calibration_shifts_weight_to_kri_that_predicts_losses(spark, tmp_path):
    # Limit breaches occur at the high-loss locations; reconciliation breaks are uncorrelated with losses.
    days = [f"{year}-{month:02}-10" for year in (2024, 2025) for month in range(1, 13)]
    events = []
    for n, day in ((n, day) for n in range(60) for day in days):
        type_flags = {
            "Limit Breach": n % 2,
            "Reconciliation Break": n % 3,
            "Processing Error": True,
        }
        columns = {"booking_location": f"L{n}", "loss_chf": "9000" if n % 2 else "10"}
        events += [
            event(f"{n}{day}{event_type}", day, event_type=event_type, **columns)
            for event_type in type_flags
            if type_flags[event_type]
        ]
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=events,
        fact_volume_daily=[
            volume(day, booking_location=f"L{n}") for n in range(60) for day in days
        ],
        event_losses=[row for row in events if row["event_type"] == "Processing Error"],
        dim_date=make_calendar("2024-01-01", "2025-12-31"),
        kri_thresholds=thresholds(),
    )
    output_dir = str(tmp_path / "out")
    proposal = {
        row.kri_id: row
        for row in JOBS["weight_calibration"](spark, data_dir, output_dir).collect()
    }
    weights = {kri_id: row.proposed_weight for kri_id, row in proposal.items()}
    published_df = Store(spark, output_dir).read("reweighted_kri_thresholds")
    assert dict(published_df.select("kri_id", "weight").collect()) == weights
    assert sum(weights.values()) == Decimal("1.3") and min(weights.values()) >= 0
    assert (max(weights, key=weights.get), min(weights, key=weights.get)) == (
        "KRI_11",
        "KRI_10",
    )
    assert (
        proposal["KRI_11"].proposed_score_correlation
        > 0.95
        > proposal["KRI_11"].current_score_correlation
    )


def test_proposed_weights_improve_correlation_on_held_out_months(spark, medium_dir):
    row = JOBS["weight_calibration"](spark, medium_dir).first()
    assert row.proposed_score_correlation > row.current_score_correlation


@pytest.mark.parametrize(
    "job",
    [
        "sla_breach_model",
        "complaint_outcome_model",
        "red_next_month_model",
        "expected_incidents",
        "slice_clusters",
        "event_count_forecast",
        "weight_calibration",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
