"""Event cleaning, and aggregation of the event and volume facts by month, day and root cause."""

from datetime import date

from pyspark.sql import DataFrame

from amberline.functions.dates import truncate_to_month
from amberline.functions.events import AMOUNT_TOTAL, HIGH_SEVERITY, is_clean
from amberline.functions.indicators import INCIDENT_RATE, VOLUME_COMPONENTS
from amberline.functions.sql import literal, alias_exprs, over, sums
from amberline.schemas import DEFAULT_CUTOFF, SLICE_KEYS
from amberline.skew.ordering import with_running_totals

SPIKE_DEVIATIONS = 6


def clean_events(raw: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Keep events that have a location, a product and an event date up to the cutoff.

    Other data quality issues, such as a negative amount, are reported but do not drop the event.
    """
    return raw.where(is_clean(cutoff))


def aggregate_monthly_volume(volume: DataFrame) -> DataFrame:
    """Sum transactions and clients per month and slice. Client totals are summed daily counts, not distinct clients."""
    return volume.groupBy(
        *alias_exprs(year_month=truncate_to_month("date")), *SLICE_KEYS
    ).agg(*sums(VOLUME_COMPONENTS))


def aggregate_monthly_events(events: DataFrame) -> DataFrame:
    """Aggregate event counts and measures by start month, slice and event type, treating nulls as 0."""
    return events.groupBy(
        *alias_exprs(year_month=truncate_to_month("event_date")),
        *SLICE_KEYS,
        "event_type",
    ).agg(
        *alias_exprs(
            event_count="count(*)",
            high_severity_count=f"count_if({HIGH_SEVERITY})",
            amount_chf_sum=AMOUNT_TOTAL,
            missing_fields_sum="coalesce(sum(mandatory_fields_missing_count), 0)",
            repeat_count="coalesce(sum(is_repeat), 0)",
            substantiated_count="coalesce(sum(is_substantiated), 0)",
        )
    )


def compute_rolling_incident_rate(
    events: DataFrame,
    volume: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    window_days: int = 30,
) -> DataFrame:
    """Compute each location's incident rate over the trailing `window_days`, for every day it reports volume.

    Both fact tables are pre-aggregated to one row per location and day, which bounds the window size.
    """
    reported_volume = volume.where(
        f"booking_location IS NOT NULL AND date <= {literal(cutoff)}"
    ).select(
        "booking_location", "date", "transactions_count", *alias_exprs(volume_rows="1")
    )
    incidents = events.where("event_type = 'Incident'").select(
        "booking_location", *alias_exprs(date="event_date", incidents="1")
    )
    rolling_window = over(
        ["booking_location"],
        "unix_date(date)",
        f"RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW",
    )
    return (
        reported_volume.unionByName(incidents, allowMissingColumns=True)
        .groupBy("booking_location", "date")
        .agg(*sums(["transactions_count", "incidents", "volume_rows"]))
        .select(
            "booking_location",
            "date",
            "volume_rows",
            *alias_exprs(
                transactions_count=f"coalesce(sum(transactions_count) {rolling_window}, 0)",
                incidents=f"coalesce(sum(incidents) {rolling_window}, 0)",
            ),
        )
        .where("volume_rows > 0")
        .drop("volume_rows")
        .select("*", *alias_exprs(rate_per_1k_txn=INCIDENT_RATE.formula()))
    )


def detect_spikes(
    events: DataFrame, volume: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Find days on which a location's event count far exceeds its trailing business-day average.

    A business day is one on which the location reported volume. At least half of the preceding
    `baseline_days` must be business days; otherwise there is no baseline and no spike is reported.

    Daily counts are approximately Poisson, so the standard deviation is the square root of the mean. It
    is floored at 1 so that a few events at a low-activity location are not flagged.
    """
    daily_keys = ["booking_location", "event_date"]
    baseline_frame = f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    baseline_window = over(
        ["booking_location"], "unix_date(event_date)", baseline_frame
    )
    top_cause_expr = "min(struct(-events AS rarity, root_cause)) FILTER (WHERE root_cause IS NOT NULL)"
    business_days = (
        volume.select(
            "booking_location", *alias_exprs(event_date="date", in_business="true")
        )
        .dropna()
        .distinct()
    )
    return (
        events.groupBy(*daily_keys, "root_cause")
        .agg(*alias_exprs(events="count(*)"))
        .groupBy(*daily_keys)
        .agg(*alias_exprs(event_count="sum(events)", commonest=top_cause_expr))
        .join(business_days, daily_keys, "full")
        .select(
            *daily_keys,
            "event_count",
            *alias_exprs(
                observed_days=f"count(in_business) {baseline_window}",
                usual_count=f"avg(if(in_business, coalesce(event_count, 0), NULL)) {baseline_window}",
                main_cause="commonest.root_cause",
                main_cause_count="coalesce(-commonest.rarity, 0)",
            ),
        )
        .where(f"2 * observed_days >= {baseline_days}")
        .where(
            f"event_count > usual_count + {SPIKE_DEVIATIONS} * sqrt(greatest(usual_count, 1))"
        )
    )


def root_cause_pareto(events: DataFrame) -> DataFrame:
    """Rank root causes by descending frequency within each event type, with their cumulative share of events.

    Root causes can be free text, so cardinality grows with the data and the ranking is range-partitioned.
    """
    cause_totals = events.groupBy("event_type", "root_cause").agg(
        *alias_exprs(event_count="count(*)", amount_chf_sum=AMOUNT_TOTAL)
    )
    ranked = with_running_totals(
        cause_totals.select(
            "*", *alias_exprs(rarity="-event_count", unnamed="root_cause IS NULL")
        ),
        keys=["event_type"],
        order=["rarity", "unnamed", "root_cause"],
        cause_rank="1",
        covered="event_count",
    )
    return ranked.select(
        *cause_totals.columns,
        "cause_rank",
        *alias_exprs(cumulative_share="covered / covered_overall"),
    )
