"""Jobs that check the quality of the data underlying the KRIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import integrity, profiling, quality, versions
from amberline.plans.book import RiskBook
from amberline.schemas import (
    AFFILIATE_KRIS,
    CALENDAR,
    DEFAULT_CUTOFF,
    EVENT_FEED,
    EVENTS,
    LOCATIONS,
    PRODUCTS,
    STAR_SCHEMA,
    TEAMS,
)
from amberline.sources.store import Store


def dq_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish the count of raw events failing each data quality rule, and return the counts in descending order."""
    summary = quality.summary(RiskBook(spark, data_dir).raw_events, cutoff)
    return quality.sort_by_count_desc(
        Store(spark, output_dir).publish("dq_summary", summary)
    )


def dq_issues_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish one row per raw event and failed rule, for drill-down."""
    issues = quality.find_quality_issues(RiskBook(spark, data_dir).raw_events, cutoff)
    return Store(spark, output_dir).publish("dq_issues_long", issues)


def dq_raw_vs_clean(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Reconcile raw and clean events against each other and against the data quality rules."""
    return quality.reconcile_raw_and_clean(RiskBook(spark, data_dir).raw_events, cutoff)


def dq_by_source(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count data quality failures per source system and month."""
    return quality.count_failures_by_source(
        RiskBook(spark, data_dir).raw_events, cutoff
    )


def dq_lifecycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose dates and status are inconsistent."""
    return quality.find_lifecycle_issues(RiskBook(spark, data_dir).raw_events)


def dq_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that seem to have been entered more than once, under different ids."""
    return quality.find_duplicate_events(RiskBook(spark, data_dir).raw_events)


def dq_score_impact(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the scores affected by events that pass cleaning but fail a data quality rule."""
    book = RiskBook(spark, data_dir, cutoff)
    return quality.compute_score_impact(
        book.events, book.volume, book.months, book.scorecard, cutoff
    )


def dq_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate primary keys that would exist if the event feed were appended without merging."""
    book = RiskBook(spark, data_dir)
    keys_by_table = {
        spec.name: book.read(spec).select(spec.key) for spec in STAR_SCHEMA if spec.key
    }
    keys_by_table[EVENTS.name] = keys_by_table[EVENTS.name].union(
        book.read(EVENT_FEED).select(EVENTS.key)
    )
    return integrity.find_key_violations(keys_by_table)


def dq_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table values that are missing from or inconsistent with the dimension tables."""
    book = RiskBook(spark, data_dir)
    lookups = (book.read(spec) for spec in (CALENDAR, LOCATIONS, TEAMS, PRODUCTS))
    return integrity.find_dimension_violations(book.raw_events, book.volume, *lookups)


def dq_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the matching dimension value for misspelled locations, teams and products."""
    book = RiskBook(spark, data_dir)
    dimensions = {spec.key: book.read(spec) for spec in (LOCATIONS, TEAMS, PRODUCTS)}
    return integrity.suggest_spelling_corrections(
        book.raw_events, book.volume, dimensions
    )


def dq_affiliate_submissions(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find monthly affiliate submissions that are missing, are duplicated or contain invalid values."""
    return integrity.find_submission_issues(
        RiskBook(spark, data_dir).read(AFFILIATE_KRIS), cutoff
    )


def events_without_volume(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find clean events excluded from all rates because their month and slice have no valid volume."""
    book = RiskBook(spark, data_dir, cutoff)
    return integrity.events_without_volume(book.events, book.volume)


def volume_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each slice's volume for missing days and months, duplicate rows and invalid counts."""
    book = RiskBook(spark, data_dir)
    return integrity.volume_completeness(book.volume, book.read(CALENDAR))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event column per source system: null, empty string and approximate distinct counts."""
    return profiling.profile_by(RiskBook(spark, data_dir).raw_events, "source_system")


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source system's reporting lag for new events, to determine when a month's data is stable."""
    book = RiskBook(spark, data_dir)
    return versions.compute_reporting_lag(book.raw_events, book.read(EVENT_FEED))
