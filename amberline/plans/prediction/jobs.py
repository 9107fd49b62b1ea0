"""Jobs that train models on the fact tables: benchmarks, peer groups, early warnings and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.models import benchmarks, forecast, outcomes, peers
from amberline.models.forecast import DEFAULT_FIRST_MONTH
from amberline.models.outcomes import DEFAULT_SPLIT_DATE
from amberline.plans.book import RiskBook
from amberline.schemas import DEFAULT_CUTOFF


def expected_incidents(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare each slice's monthly incident count with the expected count for its volume and dimensions."""
    return benchmarks.expected_incidents(RiskBook(spark, data_dir, cutoff).components)


def slice_clusters(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, groups: int = 5
) -> DataFrame:
    """Cluster slices into peer groups with similar traffic light profiles."""
    book = RiskBook(spark, data_dir, cutoff)
    return peers.cluster_peer_groups(book.kris, book.scorecard, groups)


def sla_breach_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    split: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Predict whether an event will breach its SLA, using features known when it was opened."""
    return outcomes.sla_breaches(
        RiskBook(spark, data_dir, cutoff).events, split, cutoff
    )


def complaint_outcome_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    split: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Predict which complaints will be substantiated, including those that are still undecided."""
    return outcomes.complaint_outcomes(RiskBook(spark, data_dir, cutoff).events, split)


def red_next_month_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    split: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Predict which KRIs are likely to be Red next month."""
    book = RiskBook(spark, data_dir, cutoff)
    return outcomes.red_next_month(book.kris, book.scorecard, split, cutoff)


def event_count_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    first_month: date = DEFAULT_FIRST_MONTH,
    months: int = 3,
) -> DataFrame:
    """Forecast monthly event counts per location and event type, and return them with the actuals."""
    return forecast.forecast_event_counts(
        RiskBook(spark, data_dir, cutoff).events, first_month, months
    )
