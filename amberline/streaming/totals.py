"""Additive aggregates that micro-batches update with signed deltas."""

from datetime import date

from pyspark.sql import DataFrame

from amberline.functions import grading
from amberline.functions.dates import truncate_to_month, utc_day
from amberline.functions.events import HIGH_SEVERITY, is_clean
from amberline.functions.indicators import INCIDENT_RATE, VOLUME_COMPONENTS
from amberline.functions.sql import all_not_null, literal, alias_exprs, sums
from amberline.operators import quality, versions
from amberline.schemas import GRAIN_KEYS, SLICE_KEYS


def compute_volume_totals(volume: DataFrame) -> DataFrame:
    """Aggregate volume by month and slice, including the number of rows added by deliveries."""
    return volume.groupBy(
        *alias_exprs(year_month=truncate_to_month("date")), *SLICE_KEYS
    ).agg(*sums(VOLUME_COMPONENTS), *alias_exprs(added_rows="count(delivery_id)"))


def compute_event_count_deltas(changes: DataFrame, cutoff: date) -> DataFrame:
    """Compute net changes to the monthly counts, adding new event versions and retracting superseded ones."""
    return (
        versions.to_signed_deltas(changes)
        .where(is_clean(cutoff))
        .groupBy(
            *alias_exprs(year_month=truncate_to_month("event_date")),
            *SLICE_KEYS,
            "event_type",
        )
        .agg(
            *alias_exprs(
                event_count="sum(sign)",
                high_severity_count=f"sum(if({HIGH_SEVERITY}, sign, 0))",
                unclosed_count="sum(if(close_date IS NULL, sign, 0))",
                amount_chf_sum="CAST(sum(sign * coalesce(amount_chf, 0)) AS decimal(28,2))",
            )
        )
    )


def count_daily_failures(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Count deliveries and their data-quality failures by UTC arrival date and source system."""
    return deliveries.groupBy(
        *alias_exprs(received_date=utc_day("received_at")), "source_system"
    ).agg(*alias_exprs(delivery_count="count(*)"), *quality.failure_counts(cutoff))


def compute_incident_rate_deltas(
    changes: DataFrame, volume: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the incident rate's numerator and denominator deltas from new event versions and volume rows."""
    incidents = (
        versions.to_signed_deltas(changes)
        .where(
            f"event_type = 'Incident' AND {is_clean(cutoff)} AND {all_not_null(SLICE_KEYS)}"
        )
        .select(
            *alias_exprs(
                year_month=truncate_to_month("event_date"),
                incidents="sign",
                volume_rows="0",
            ),
            *SLICE_KEYS,
        )
    )
    transactions = volume.select(
        *alias_exprs(
            year_month=truncate_to_month("date"), incidents="0", volume_rows="1"
        ),
        *SLICE_KEYS,
        "transactions_count",
    )
    return (
        transactions.unionByName(incidents, allowMissingColumns=True)
        .groupBy(*GRAIN_KEYS)
        .agg(*sums(["volume_rows", "transactions_count", "incidents"]))
    )


def incident_light_expr(thresholds: DataFrame) -> str:
    """Build the traffic-light SQL expression for the incident rate in `value`; null if a bound is missing."""
    predicate = f"kri_id = {literal(INCIDENT_RATE.kri_id)} AND {grading.HAS_BOUNDS}"
    bounds = thresholds.where(predicate).select("greenmax", "ambermax").first()
    return (
        grading.grade_to_traffic_light(grading.level("value", *map(literal, bounds)))
        if bounds
        else "string(NULL)"
    )


def with_incident_rate(totals: DataFrame, light_expr: str) -> DataFrame:
    """Add or recompute the incident rate and traffic-light columns."""
    rates = totals.drop("value", "traffic_light").select(
        "*", *alias_exprs(value=INCIDENT_RATE.formula())
    )
    return rates.select("*", *alias_exprs(traffic_light=light_expr))
