"""Event versioning for a feed with late, duplicate and out-of-order records.

Versions are ordered solely by `delivery_id`. A stored row that did not come from the feed has a null
`delivery_id` and is treated as older than any delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.dates import utc_day
from amberline.functions.sql import ROWS_BEFORE_CURRENT, alias_exprs, over, record
from amberline.operators.percentiles import build_day_histogram, day_percentile
from amberline.schemas import EVENTS
from amberline.session import materialize
from amberline.skew.joins import KeySet
from amberline.skew.ordering import partition_by_range

_VERSION_STRUCT = record(EVENTS.columns)


def deduplicate_events(df: DataFrame, order_by: str) -> DataFrame:
    """Return the first row for each non-null `event_id`, ordered by `order_by`.

    Spark also applies the `row_number` filter before the shuffle, so even an event with many
    versions shuffles only one row per task.
    """
    return (
        df.where("event_id IS NOT NULL")
        .select(
            "*", *alias_exprs(_place=f"row_number() {over(['event_id'], order_by)}")
        )
        .where("_place = 1")
        .drop("_place")
    )


def with_null_delivery_id(df: DataFrame) -> DataFrame:
    """Add a null `delivery_id`, which marks stored rows as older than any delivery."""
    return df.select("*", *alias_exprs(delivery_id="bigint(NULL)"))


def get_newer_versions(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered versions to upsert into `stored`, projected to its columns.

    The additional `replaced` column holds the superseded stored row, or null for a new event.
    """
    latest_versions = materialize(
        deduplicate_events(deliveries.select(*stored.columns), "delivery_id DESC")
    )
    return _with_replaced_row(latest_versions, stored).where(
        "replaced.delivery_id IS NULL OR replaced.delivery_id < delivery_id"
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert `get_newer_versions` output to deltas: `sign` is 1 for new rows and -1 for replaced rows."""
    additions = changes.drop("replaced").select("*", *alias_exprs(sign="1"))
    retractions = changes.where("replaced IS NOT NULL").select(
        "replaced.*", *alias_exprs(sign="-1")
    )
    return additions.unionByName(retractions)


def classify_merge_outcomes(merged: DataFrame, pre_merge: DataFrame) -> DataFrame:
    """Label each merged event as 'inserted', 'updated' or 'unchanged' relative to `pre_merge`.

    Only rows with a `delivery_id` are compared; the rest are original stored rows and thus unchanged.
    """
    outcome_expr = f"""CASE
        WHEN replaced IS NULL THEN 'inserted' WHEN replaced = {_VERSION_STRUCT} THEN 'unchanged'
        ELSE 'updated'
    END"""
    compared = _with_replaced_row(
        merged.where("delivery_id IS NOT NULL"), pre_merge
    ).select(*EVENTS.columns, *alias_exprs(outcome=outcome_expr))
    unchanged = merged.where("delivery_id IS NULL").select(
        *EVENTS.columns, *alias_exprs(outcome="'unchanged'")
    )
    return unchanged.union(compared)


def build_version_history(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 event history: one row per changed version, with its `delivery_id` validity range."""
    stored = with_null_delivery_id(stored.where("event_id IS NOT NULL"))
    delivered = feed.where("event_id IS NOT NULL").select(*stored.columns)
    delivered_keys = KeySet.of(materialize(delivered.select("event_id").distinct()))
    versions = delivered_keys.among(stored).unionByName(delivered.distinct())
    stored_only = delivered_keys.absent_from(stored).select(
        "*", *alias_exprs(version_no="1", to_delivery_id="bigint(NULL)")
    )
    return stored_only.unionByName(_number_changed_versions(versions)).select(
        *EVENTS.columns,
        "version_no",
        *alias_exprs(from_delivery_id="delivery_id"),
        "to_delivery_id",
        *alias_exprs(is_current="to_delivery_id IS NULL"),
    )


def compute_reporting_lag(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize the days from a new event's `event_date` to its first arrival, per source system."""
    arrivals = feed.select(
        "event_id", "delivery_id", "received_at", "event_date", "source_system"
    )
    received_date = utc_day("received_at")
    lags = (
        deduplicate_events(arrivals, "received_at, delivery_id")
        .where("event_date IS NOT NULL")
        .join(stored.hint("merge"), "event_id", "anti")
        .select("*", *alias_exprs(days=f"datediff({received_date}, event_date)"))
    )
    return (
        build_day_histogram(
            lags,
            ["source_system"],
            late=f"count_if({received_date} > last_day(event_date))",
        )
        .groupBy("source_system")
        .agg(
            *alias_exprs(
                event_count="sum(items)",
                mean_lag_days="sum(days * items) / sum(items)",
                p85_lag_days=day_percentile(85),
                max_lag_days="max(days)",
                after_month_end="sum(late)",
            )
        )
    )


def _with_replaced_row(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored row with the same `event_id` to each version as the `replaced` struct.

    The stored table is pre-filtered by ID, so few non-matching rows reach its single shuffle.
    """
    candidates = KeySet.of(versions.select("event_id")).candidates(stored)
    candidates = candidates.select(
        "event_id", *alias_exprs(replaced=record(stored.columns))
    )
    return versions.join(candidates, "event_id", "left").select(
        *versions.columns, "replaced"
    )


def _number_changed_versions(versions: DataFrame) -> DataFrame:
    """Drop consecutive duplicate versions and add `version_no` and `to_delivery_id`.

    The feed may be heavily skewed towards one event, so windows run over segments (an event's rows
    within one range partition). `_get_range_neighbors` supplies the context from the other segments.
    """
    segment_keys = ["event_id", "range_id"]
    segment_window = over(segment_keys, "delivery_id")
    partitioned = partition_by_range(versions, ["event_id", "delivery_id"]).select(
        *segment_keys, "delivery_id", *alias_exprs(version=_VERSION_STRUCT)
    )
    return (
        # Safe to broadcast: at most two rows per range partition.
        partitioned.join(
            F.broadcast(_get_range_neighbors(partitioned)), segment_keys, "left"
        )
        .select("*", *alias_exprs(repeats=f"version = lag(version) {segment_window}"))
        .where("NOT coalesce(repeats, first_repeats, false)")
        .select(
            "version.*",
            "delivery_id",
            *alias_exprs(
                version_no=f"int(coalesce(kept_before, 0) + row_number() {segment_window})",
                to_delivery_id=f"coalesce(lead(delivery_id) {segment_window}, next_kept)",
            ),
        )
    )


def _get_range_neighbors(partitioned: DataFrame) -> DataFrame:
    """Summarize the versions before and after each segment, for events that may span range partitions."""
    boundary_events = (
        partitioned.groupBy("range_id")
        .agg(*alias_exprs(event_id="max(event_id)"))
        .drop("range_id")
    )
    segment_window = over(["event_id", "range_id"], "delivery_id")
    sort_key = "struct(delivery_id)"
    segments = (
        partitioned.join(F.broadcast(boundary_events), "event_id", "semi")
        .select("*", *alias_exprs(changes=f"version != lag(version) {segment_window}"))
        .groupBy("event_id", "range_id")
        .agg(
            *alias_exprs(
                first_version=f"min_by(version, {sort_key})",
                last_version=f"max_by(version, {sort_key})",
                first_delivery="min(delivery_id)",
                first_change="min(delivery_id) FILTER (WHERE changes)",
                change_count="count_if(changes)",
            )
        )
    )
    first_is_duplicate = (
        f"first_version <=> lag(last_version) {over(['event_id'], 'range_id')}"
    )
    preceding_window = over(["event_id"], "range_id", ROWS_BEFORE_CURRENT)
    following_window = over(["event_id"], "range_id DESC", ROWS_BEFORE_CURRENT)
    return segments.select("*", *alias_exprs(first_repeats=first_is_duplicate)).select(
        "event_id",
        "range_id",
        "first_repeats",
        *alias_exprs(
            kept_before=f"sum(change_count + if(first_repeats, 0, 1)) {preceding_window}",
            next_kept=f"min(if(first_repeats, first_change, first_delivery)) {following_window}",
        ),
    )
