"""Backtesting of traffic-light grades against each slice's realised losses in subsequent months."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from amberline.functions.dates import month_number
from amberline.functions.sql import all_not_null, literal, alias_exprs, over
from amberline.schemas import DEFAULT_CUTOFF, GRAIN_KEYS, SLICE_KEYS


def with_future_losses(
    components: DataFrame,
    events: DataFrame,
    postings: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    horizon: int = 3,
) -> DataFrame:
    """Add `later_loss_chf` and `later_transactions` per month and slice, summed over the next `horizon` months.

    An event's loss is the sum of its postings, including recoveries and regardless of posting date, and
    is attributed to its start month. Only rows that can be evaluated are kept: those with no null key,
    whose horizon has ended by the cutoff and has a positive transaction total.
    """
    event_losses = postings.groupBy("event_id").agg(
        *alias_exprs(loss="CAST(sum(loss_chf) AS decimal(28,2))")
    )
    future_losses = (
        events.join(event_losses.hint("merge"), "event_id")
        .select("*", *alias_exprs(back=f"explode(sequence(1, {horizon}))"))
        .groupBy(
            *alias_exprs(month=f"{month_number('event_date')} - back"), *SLICE_KEYS
        )
        .agg(*alias_exprs(loss="sum(loss)"))
    )
    horizon_window = over(
        SLICE_KEYS, "month", f"RANGE BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING"
    )
    return (
        components.where(all_not_null(GRAIN_KEYS))
        .select("*", *alias_exprs(month=month_number("year_month")))
        .select(
            "*",
            *alias_exprs(
                later_transactions=f"sum(transactions_count) {horizon_window}"
            ),
        )
        .where(
            f"later_transactions > 0 AND month + {horizon} < {month_number(literal(cutoff + timedelta(1)))}"
        )
        .join(future_losses, ["month", *SLICE_KEYS], "left")
        .select(
            *components.columns,
            *alias_exprs(later_loss_chf="CAST(coalesce(loss, 0) AS decimal(28,2))"),
            "later_transactions",
        )
    )


def compute_loss_by_grade(graded: DataFrame) -> DataFrame:
    """Aggregate future losses per KRI and traffic light, with the pooled loss rate and its lift over Green."""
    green_rate = (
        f"max(if(traffic_light = 'Green', loss_per_1k_txn, NULL)) {over(['kri_id'])}"
    )
    return (
        graded.groupBy("kri_id", "traffic_light")
        .agg(
            *alias_exprs(
                case_count="count(*)",
                harmed_count="count_if(later_loss_chf > 0)",
                later_loss_chf="CAST(sum(later_loss_chf) AS decimal(28,2))",
                later_transactions="sum(later_transactions)",
            )
        )
        .select(
            "*",
            *alias_exprs(
                loss_per_1k_txn="double(later_loss_chf) / later_transactions * 1000"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                lift=f"try_divide(loss_per_1k_txn, greatest({green_rate}, 0))"
            ),
        )
    )
