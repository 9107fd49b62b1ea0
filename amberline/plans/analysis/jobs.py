"""Jobs that produce the data for a risk dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import attribution, facts, linking, rollups, trends
from amberline.plans.book import RiskBook
from amberline.schemas import DEFAULT_CUTOFF


def risk_overview(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarize each month with traffic light counts and the mean and maximum slice score."""
    book = RiskBook(spark, data_dir, cutoff)
    return rollups.summarize_by_month(book.kris, book.scorecard)


def risk_drilldown(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute KRIs and scores at every hierarchy level, from firm-wide down to product."""
    book = RiskBook(spark, data_dir, cutoff)
    return rollups.build_drilldown(book.components, book.scorecard)


def risk_cube(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the monthly score for every combination of region, team and product filters."""
    book = RiskBook(spark, data_dir, cutoff)
    return rollups.build_score_cube(book.components, book.scorecard)


def kri_quarterly(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each slice's quarterly KRIs and score from its summed monthly components."""
    book = RiskBook(spark, data_dir, cutoff)
    return rollups.roll_up_by_quarter(book.components, book.scorecard)


def risk_trend(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each slice's monthly score and its month-over-month change."""
    book = RiskBook(spark, data_dir, cutoff)
    return trends.compute_score_trend(book.kris, book.scorecard)


def kri_trend(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the month-over-month and year-over-year change in each KRI value."""
    return trends.compute_kri_trend(RiskBook(spark, data_dir, cutoff).kris)


def score_change_drivers(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Attribute each monthly score change to the KRIs whose traffic light changed."""
    book = RiskBook(spark, data_dir, cutoff)
    return trends.compute_score_changes(book.kris, book.scorecard)


def light_transitions(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count each KRI's month-to-month traffic light transitions to measure persistence."""
    book = RiskBook(spark, data_dir, cutoff)
    return trends.count_light_transitions(book.kris, book.scorecard)


def red_streaks(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    min_months: int = 2,
) -> DataFrame:
    """List the KRIs that stayed Red for at least `min_months` consecutive months, for escalation."""
    book = RiskBook(spark, data_dir, cutoff)
    return trends.find_red_streaks(book.kris, book.scorecard, cutoff, min_months)


def top_drivers(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, count: int = 3
) -> DataFrame:
    """List the KRIs that contribute most to each monthly score."""
    book = RiskBook(spark, data_dir, cutoff)
    return attribution.top_drivers(book.kris, book.scorecard, count)


def riskiest_slices(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Rank the highest-scoring slices per region and month."""
    book = RiskBook(spark, data_dir, cutoff)
    return attribution.riskiest_slices(book.kris, book.scorecard, count)


def fragile_lights(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find borderline Amber and Red grades that depend on a single event, for review before escalation."""
    book = RiskBook(spark, data_dir, cutoff)
    return attribution.fragile_lights(book.components, book.events, book.scorecard)


def red_kri_evidence(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """List the events that contribute to each Red KRI value."""
    book = RiskBook(spark, data_dir, cutoff)
    return attribution.find_red_kri_events(
        book.components, book.scorecard, book.events, book.months
    )


def root_cause_pareto(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Rank each event type's root causes by event count for a Pareto analysis."""
    return facts.root_cause_pareto(RiskBook(spark, data_dir, cutoff).events)


def event_spikes(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    baseline_days: int = 28,
) -> DataFrame:
    """Detect daily spikes, such as outages, that inflate a location's monthly totals, with their main cause."""
    book = RiskBook(spark, data_dir, cutoff)
    return facts.detect_spikes(book.events, book.volume, baseline_days)


def linked_event_groups(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Group events that probably share one underlying failure, across teams, products and days."""
    return linking.find_linked_groups(RiskBook(spark, data_dir, cutoff).events)
