"""Jobs that report on the open backlog, exceptions and closure times."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from amberline.functions.events import HIGH_AMOUNT_CHF
from amberline.operators import backlog, closure
from amberline.operators.exceptions import (
    build_exception_history,
    find_exceptions,
    build_worklist,
)
from amberline.plans.book import RiskBook
from amberline.schemas import CALENDAR, DEFAULT_CUTOFF
from amberline.sources.store import Store


def open_events(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """List the items that were open at each month end in the reporting calendar."""
    book = RiskBook(spark, data_dir, cutoff)
    return backlog.open_events(book.events, book.months)


def open_snapshot(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the open, aged, over-SLA and overdue items per month end, slice and type."""
    book = RiskBook(spark, data_dir, cutoff)
    return backlog.open_snapshot(book.events, book.months)


def backlog_rollforward(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Roll each slice's backlog forward by month: opening balance plus opened minus closed."""
    book = RiskBook(spark, data_dir, cutoff)
    return backlog.compute_rollforward(book.events, book.months)


def backlog_daily(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each location's daily backlog to show intra-month peaks."""
    book = RiskBook(spark, data_dir, cutoff)
    return backlog.compute_daily_backlog(book.events, book.read(CALENDAR))


def backlog_ageing(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Group the items open at the cutoff into age buckets, per location and type."""
    return backlog.compute_ageing(RiskBook(spark, data_dir, cutoff).events, cutoff)


def exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_CUTOFF,
    amount_limit: Decimal = HIGH_AMOUNT_CHF,
) -> DataFrame:
    """Publish the open items flagged as exceptions on the `as_of` date, with their reasons.

    The table name includes the date, so tables for other dates are not overwritten.
    """
    flagged_events = find_exceptions(
        RiskBook(spark, data_dir, as_of).events, as_of, amount_limit
    )
    return Store(spark, output_dir).publish(
        f"exceptions_{as_of.isoformat()}", flagged_events
    )


def exceptions_history(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count month-end exceptions by reason, along with the number that are new each month."""
    book = RiskBook(spark, data_dir, cutoff)
    return build_exception_history(book.events, book.months)


def exception_worklist(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """List the highest-priority exceptions for each location and team."""
    return build_worklist(
        find_exceptions(RiskBook(spark, data_dir, as_of).events, as_of), count
    )


def incident_closure(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the mean days to close an incident, per slice and start month."""
    return closure.compute_mean_closure_days(RiskBook(spark, data_dir, cutoff).events)


def closure_restatement(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Show how late closures restated each month's mean incident closure time."""
    return closure.compute_closure_restatements(
        RiskBook(spark, data_dir, cutoff).events
    )


def closure_survival(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate time-to-close survival curves by severity, treating open incidents as censored."""
    return closure.compute_survival_curve(
        RiskBook(spark, data_dir, cutoff).events, cutoff
    )


def closure_quantiles(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the median and upper quantiles of days to close, per month, region and event type."""
    return closure.compute_closure_quantiles(RiskBook(spark, data_dir, cutoff).events)


def sla_attainment(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the share of events closed within their SLA, accounting for intra-month breaches."""
    return closure.compute_sla_attainment(
        RiskBook(spark, data_dir, cutoff).events, cutoff
    )
