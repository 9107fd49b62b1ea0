"""Jobs that fully refresh the reports or incrementally apply pending feed deliveries to published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import (
    attribution,
    indicators,
    profiling,
    quality,
    rollups,
    scoring,
    trends,
    versions,
)
from amberline.operators.exceptions import find_exceptions
from amberline.plans.book import RiskBook
from amberline.plans.refresh.merging import (
    IncrementalReport,
    initialize_fact_tables,
    merge_events,
)
from amberline.schemas import (
    CALENDAR,
    DEFAULT_CUTOFF,
    EVENT_FEED,
    EVENTS,
    THRESHOLDS,
    VOLUME,
    VOLUME_FEED,
)
from amberline.sources.store import Store

# Maps each full refresh result to the column summed for its reconciliation control total.
RESULT_CONTROL_COLUMNS = {
    "events_clean": "amount_chf",
    "kri_monthly": "kri_06_open_items_over_sla_per_10k_clients",
    "kri_graded": "contribution",
    "risk_score": "risk_score",
    "exceptions": "age_days",
    "dq_summary": "cnt",
    "dq_issues_long": "amount_chf",
}


def refresh_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recompute the seven main results and publish them atomically.

    Returns each result's row count and control total, computed from the published data.
    """
    book = RiskBook(spark, data_dir, cutoff)
    book.check(EVENTS, VOLUME, CALENDAR, THRESHOLDS)
    with Store(spark, output_dir).publishing() as store:
        kris, *_ = store.replace_all(
            {
                "kri_monthly": book.kris,
                "events_clean": book.events,
                "exceptions": find_exceptions(book.events, cutoff),
                "dq_summary": quality.summary(book.raw_events, cutoff),
                "dq_issues_long": quality.find_quality_issues(book.raw_events, cutoff),
            }
        )
        store.replace_all(
            {
                "kri_graded": scoring.grade_kris(
                    indicators.to_long(kris), book.thresholds
                ),
                "risk_score": scoring.compute_risk_scores(kris, book.scorecard),
            }
        )
    return _compute_control_totals(store, RESULT_CONTROL_COLUMNS)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the dashboard tables in a single pass over the fact tables and publish them atomically.

    Returns each table's row count and control total, computed from the published data.
    """
    book = RiskBook(spark, data_dir, cutoff)
    book.check(EVENTS, VOLUME, CALENDAR, THRESHOLDS)
    with Store(spark, output_dir).publishing() as store:
        components = store.replace("kri_components", book.components)
        kris = indicators.kris_from_components(components)
        scorecard = book.scorecard
        tables = {
            "risk_overview": (rollups.summarize_by_month(kris, scorecard), "red_count"),
            "risk_trend": (trends.compute_score_trend(kris, scorecard), "risk_score"),
            "risk_drilldown": (
                rollups.build_drilldown(components, scorecard),
                "risk_score",
            ),
            "risk_cube": (
                rollups.build_score_cube(components, scorecard),
                "slice_count",
            ),
            "top_drivers": (attribution.top_drivers(kris, scorecard), "contribution"),
            "riskiest_slices": (
                attribution.riskiest_slices(kris, scorecard),
                "risk_score",
            ),
        }
        store.replace_all({name: df for name, (df, _) in tables.items()})
    return _compute_control_totals(
        store, {name: control_column for name, (_, control_column) in tables.items()}
    )


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Apply the event and volume feeds to the published graded KRIs, recomputing only the affected months.

    Returns the values added or restated by the latest change. The first run bootstraps the store by
    copying the fact tables and publishing their KRIs. A run with no new deliveries is a no-op.
    """
    book = RiskBook(spark, data_dir, cutoff)
    store = Store(spark, output_dir)
    report = IncrementalReport(
        book,
        store,
        "kri_graded",
        lambda kris: scoring.grade_kris(indicators.to_long(kris), book.thresholds),
    )
    report.start()
    with store.publishing():
        previous_kris = store.read(report.name)
        recomputed_kris = report.apply(book.read(EVENT_FEED), book.read(VOLUME_FEED))
        if "restated_kris" not in store or not recomputed_kris.isEmpty():
            store.replace(
                "restated_kris",
                scoring.find_restatements(previous_kris, recomputed_kris),
            )
    return store.read("restated_kris")


def events_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the event feed into a stored copy of the events table, keeping each event's latest version.

    Returns the merged events, each marked as inserted, updated or unchanged relative to the input table.
    """
    book = RiskBook(spark, data_dir)
    with Store(spark, output_dir).publishing() as store:
        initialize_fact_tables(store, book, EVENTS)
        merge_events(store, book.read(EVENT_FEED))
    return versions.classify_merge_outcomes(store.read(EVENTS.name), book.raw_events)


def event_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an audit trail of every event version and the range of deliveries for which it was current."""
    book = RiskBook(spark, data_dir)
    history = versions.build_version_history(book.raw_events, book.read(EVENT_FEED))
    return Store(spark, output_dir).publish("event_history", history)


def _compute_control_totals(store: Store, control_columns: dict[str, str]) -> DataFrame:
    control_inputs = {
        name: (store.read(name), control_column)
        for name, control_column in control_columns.items()
    }
    return profiling.compute_control_totals(control_inputs).withColumnRenamed(
        "table_name", "result_name"
    )
