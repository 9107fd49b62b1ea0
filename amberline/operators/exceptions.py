"""Exception reporting for flagged open items, both current and at historical month ends."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from amberline.functions.dates import truncate_to_month
from amberline.functions.events import (
    EXCEPTION_FLAGS,
    HIGH_AMOUNT_CHF,
    age_in_days,
    exception_flags,
    is_open,
)
from amberline.functions.sql import any_of, count_true, literal, alias_exprs, over
from amberline.operators.backlog import explode_open_month_ends
from amberline.operators.dimensions import ReportingMonths
from amberline.schemas import DEFAULT_CUTOFF, SLICE_KEYS
from amberline.skew.joins import join_null_safe


def find_exceptions(
    events: DataFrame,
    as_of: date = DEFAULT_CUTOFF,
    amount_threshold: Decimal = HIGH_AMOUNT_CHF,
) -> DataFrame:
    """Return events open on `as_of` with at least one exception flag set, adding their age and all five flags."""
    as_of_expr = literal(as_of)
    return (
        events.where(is_open(as_of_expr))
        .select(
            "*",
            *alias_exprs(
                age_days=age_in_days(as_of_expr),
                **exception_flags(as_of_expr, amount_threshold),
            ),
        )
        .where(any_of(EXCEPTION_FLAGS))
    )


def build_exception_history(
    events: DataFrame,
    months: ReportingMonths,
    amount_threshold: Decimal = HIGH_AMOUNT_CHF,
) -> DataFrame:
    """Count exceptions per month end and slice: in total, per flag, and new rather than carried over.

    An item's status at the previous month end is derived from its own dates, which avoids a self-join.
    """
    prev_month_end = f"date_sub({truncate_to_month('month_end')}, 1)"
    previously_flagged = any_of(
        exception_flags(prev_month_end, amount_threshold).values()
    )
    return (
        explode_open_month_ends(events, months)
        .select(
            "month_end",
            *SLICE_KEYS,
            *alias_exprs(
                carried_over=f"{is_open(prev_month_end)} AND {previously_flagged}"
            ),
            *alias_exprs(**exception_flags("month_end", amount_threshold)),
        )
        .where(any_of(EXCEPTION_FLAGS))
        .groupBy("month_end", *SLICE_KEYS)
        .agg(
            *alias_exprs(
                exception_count="count(*)", new_count="count_if(NOT carried_over)"
            ),
            *alias_exprs(
                **{f"{flag}_count": f"count_if({flag})" for flag in EXCEPTION_FLAGS}
            ),
        )
    )


def build_worklist(exceptions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` exceptions per location and team, ranked by flag count and then age, both descending.

    Queue length is aggregated separately because a window count would send the whole queue to one task.
    With only the ranking window, each task is limited to `top_n` rows per queue before the shuffle.
    """
    queue_keys = ["booking_location", "team"]
    priority_window = over(queue_keys, "reason_count DESC, age_days DESC, event_id")
    top_exceptions = (
        exceptions.select(
            "*", *alias_exprs(reason_count=f"int({count_true(EXCEPTION_FLAGS)})")
        )
        .select("*", *alias_exprs(queue_position=f"row_number() {priority_window}"))
        .where(f"queue_position <= {top_n}")
    )
    queue_lengths = exceptions.groupBy(*queue_keys).agg(
        *alias_exprs(queue_length="count(*)")
    )
    detail_columns = ["event_id", "event_type", "severity", "age_days", "reason_count"]
    return join_null_safe(top_exceptions, queue_lengths, queue_keys).select(
        *queue_keys, "queue_position", "queue_length", *detail_columns
    )
