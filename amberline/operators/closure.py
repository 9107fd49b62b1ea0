"""Event closure times and SLA attainment.

Durations are whole days. All window functions run over daily or monthly aggregates, not individual events.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amberline.functions.dates import truncate_to_month
from amberline.functions.events import CLOSED, CLOSED_INCIDENT, DAYS_TO_CLOSE, days_open
from amberline.functions.sql import ROWS_THROUGH_CURRENT, literal, alias_exprs, over
from amberline.operators.percentiles import build_day_histogram, day_percentile
from amberline.schemas import DEFAULT_CUTOFF, GRAIN_KEYS, SLICE_KEYS


def compute_mean_closure_days(events: DataFrame) -> DataFrame:
    """Compute the mean days to close an incident, per slice and the month in which it opened."""
    return (
        events.where(CLOSED_INCIDENT)
        .groupBy(*alias_exprs(year_month=truncate_to_month("event_date")), *SLICE_KEYS)
        .agg(
            *alias_exprs(
                closed_incidents="count(*)",
                avg_incident_closure_days=f"sum({DAYS_TO_CLOSE}) / count(*)",
            )
        )
    )


def compute_closure_restatements(events: DataFrame) -> DataFrame:
    """Restate each month's mean incident closure time as of every month with new closures."""
    running_window = over(GRAIN_KEYS, "known_month", ROWS_THROUGH_CURRENT)
    return (
        events.where(CLOSED_INCIDENT)
        .groupBy(
            *alias_exprs(year_month=truncate_to_month("event_date")),
            *SLICE_KEYS,
            *alias_exprs(
                known_month=truncate_to_month("greatest(event_date, close_date)")
            ),
        )
        .agg(*alias_exprs(newly_closed="count(*)", days=f"sum({DAYS_TO_CLOSE})"))
        .select(
            *GRAIN_KEYS,
            "known_month",
            "newly_closed",
            *alias_exprs(
                closed_incidents=f"sum(newly_closed) {running_window}",
                avg_closure_days=f"sum(days) {running_window} / sum(newly_closed) {running_window}",
            ),
        )
    )


def compute_survival_curve(
    events: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of incidents still open, by severity and duration.

    Incidents open at the cutoff are right-censored at their age, whereas a plain mean would ignore them.
    """
    at_risk_window = over(["severity"], "duration_days DESC", ROWS_THROUGH_CURRENT)
    running_window = (
        Window.partitionBy("severity")
        .orderBy("duration_days")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.where("event_type = 'Incident'")
        .groupBy("severity", *alias_exprs(duration_days=days_open(cutoff)))
        .agg(
            *alias_exprs(
                ending="count(*)",
                closed_count=f"count_if(close_date <= {literal(cutoff)})",
            )
        )
        .where("duration_days >= 0")
        .select(
            "severity",
            "duration_days",
            *alias_exprs(at_risk=f"sum(ending) {at_risk_window}"),
            "closed_count",
        )
        .where("closed_count > 0")
        .withColumn(
            "still_open_share",
            F.product(F.expr("1 - closed_count / at_risk")).over(running_window),
        )
    )


def compute_closure_quantiles(events: DataFrame) -> DataFrame:
    """Compute the median, 85th and 99th percentiles of days to close, per month, region and type."""
    group_keys = ["year_month", "region", "event_type"]
    closed_events = events.where(CLOSED).select(
        "*",
        *alias_exprs(year_month=truncate_to_month("event_date"), days=DAYS_TO_CLOSE),
    )
    quantiles = {
        f"p{percentile}_days": f"double({day_percentile(percentile)})"
        for percentile in (50, 85, 99)
    }
    return (
        build_day_histogram(closed_events, group_keys)
        .groupBy(*group_keys)
        .agg(*alias_exprs(closed_count="sum(items)", **quantiles))
    )


def compute_sla_attainment(
    events: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count events by SLA outcome and compute the attainment rate, per month, region, team and type."""
    outcome = f"""CASE
        WHEN sla_days IS NULL OR {days_open(cutoff)} < 0 THEN 'unrated'
        WHEN {days_open(cutoff)} > sla_days THEN 'breached'
        WHEN close_date <= {literal(cutoff)} THEN 'met'
        ELSE 'pending'
    END"""
    outcomes = ("met", "breached", "pending", "unrated")
    return (
        events.select("*", *alias_exprs(outcome=outcome))
        .groupBy(
            *alias_exprs(year_month=truncate_to_month("event_date")),
            "region",
            "team",
            "event_type",
        )
        .agg(
            *alias_exprs(
                **{
                    f"{name}_count": f"count_if(outcome = '{name}')"
                    for name in outcomes
                }
            )
        )
        .select(
            "*",
            *alias_exprs(
                attainment="try_divide(met_count, met_count + breached_count)"
            ),
        )
    )
