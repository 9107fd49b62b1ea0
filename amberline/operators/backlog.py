"""Backlog and ageing of open events: at month ends, daily and at the cutoff.

These operators avoid range joins between events and the calendar. Event-level views explode each event
into only the months in which it was open; totals are running sums of openings and closures.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.dates import (
    month_end,
    month_number,
    truncate_to_month,
    month_start,
)
from amberline.functions.events import (
    AMOUNT_TOTAL,
    age_in_days,
    is_aged,
    is_open,
    is_over_sla,
    is_overdue,
)
from amberline.functions.sql import (
    ROWS_THROUGH_CURRENT,
    literal,
    alias_exprs,
    explode_entries,
    over,
    sums,
)
from amberline.operators.dimensions import ReportingMonths
from amberline.schemas import DEFAULT_CUTOFF, SLICE_KEYS

# Inclusive upper bound, in days, of each age band except the open-ended oldest one.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def with_lifetime(events: DataFrame, months: ReportingMonths) -> DataFrame:
    """Add the month numbers of an event's start and of the last reporting month end it was open at."""
    return events.select(
        "*",
        *alias_exprs(
            begun_in=month_number("event_date"),
            open_until=f"least({month_number('close_date')} - 1, {months.last})",
        ),
    )


def explode_open_month_ends(events: DataFrame, months: ReportingMonths) -> DataFrame:
    """Return one row per event and `month_end` at which it was open, keeping all event columns."""
    open_from = f"greatest(begun_in, {months.first})"
    return (
        with_lifetime(events, months)
        .where(f"{open_from} <= open_until")
        .select("*", *alias_exprs(month=f"explode(sequence({open_from}, open_until))"))
        .where(months.include("month"))
        .select(*alias_exprs(month_end=month_end("month")), *events.columns)
    )


def open_events(events: DataFrame, months: ReportingMonths) -> DataFrame:
    """Return the events open at each month end, with their age as of that date."""
    return explode_open_month_ends(events, months).select(
        "month_end",
        *SLICE_KEYS,
        "event_type",
        "event_id",
        *alias_exprs(age_days=age_in_days("month_end")),
        "sla_days",
        "due_date",
    )


def open_snapshot(events: DataFrame, months: ReportingMonths) -> DataFrame:
    """Compute the month-end backlog per slice and type: open, aged, over SLA and overdue."""
    return (
        explode_open_month_ends(events, months)
        .groupBy(
            *alias_exprs(year_month=truncate_to_month("month_end")),
            *SLICE_KEYS,
            "event_type",
        )
        .agg(
            *alias_exprs(
                open_count="count(*)",
                open_over_30=f"count_if({is_aged('month_end')})",
                open_over_sla=f"count_if({is_over_sla('month_end')})",
                overdue_count=f"count_if({is_overdue('month_end')})",
                avg_age_days=f"sum({age_in_days('month_end')}) / count(*)",
            )
        )
    )


def compute_rollforward(events: DataFrame, months: ReportingMonths) -> DataFrame:
    """Compute the opening backlog, opened and closed counts, and closing backlog per month and slice.

    A `close_date` earlier than `event_date` is clamped to `event_date`.
    """
    effective_close_date = "if(close_date < event_date, event_date, close_date)"
    movements = (
        events.select(
            *SLICE_KEYS,
            explode_entries(
                [
                    {
                        "moved_in": month_number("event_date"),
                        "opened": "1",
                        "closed": "0",
                    },
                    {
                        "moved_in": month_number(effective_close_date),
                        "opened": "0",
                        "closed": "1",
                    },
                ]
            ),
        )
        .where(f"moved_in <= {months.last}")
        # Aggregate all movements before the first reporting month into one opening balance.
        .groupBy(
            *SLICE_KEYS, *alias_exprs(since=f"greatest(moved_in, {months.first - 1})")
        )
        .agg(*sums(["opened", "closed"]))
    )
    return (
        movements.select(
            "*",
            *alias_exprs(
                closing_count=f"sum(opened - closed) {over(SLICE_KEYS, 'since', ROWS_THROUGH_CURRENT)}",
                next_move=f"lead(since, 1, {months.last + 1}) {over(SLICE_KEYS, 'since')}",
            ),
        )
        .select(
            "*",
            *alias_exprs(
                month="explode(sequence(since, if(closing_count > 0, next_move - 1, since)))"
            ),
        )
        .where(months.include("month"))
        .select(
            *alias_exprs(year_month=month_start("month")),
            *SLICE_KEYS,
            *alias_exprs(
                opening_count="closing_count - if(month = since, opened - closed, 0)",
                opened_count="if(month = since, opened, 0)",
                closed_count="if(month = since, closed, 0)",
            ),
            "closing_count",
        )
    )


def compute_daily_backlog(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the open count, over-SLA count and open amount per location and calendar day.

    Regardless of its duration, an event changes the totals on at most three days: when it opens, when it
    breaches its SLA and when it closes.
    """
    months = ReportingMonths.of(calendar)
    first_day = f"unix_date({month_start(months.first)})"
    last_day = f"unix_date({month_end(months.last)})"
    open_intervals = events.where(is_open("event_date")).select(
        "booking_location",
        *alias_exprs(
            begins="bigint(unix_date(event_date))",
            breaches="unix_date(event_date) + if(sla_days < 0, 0, sla_days + 1L)",
            ends="bigint(unix_date(close_date))",
            at_stake="coalesce(amount_chf, 0)",
        ),
    )
    breach_flag = "if(breaches < coalesce(ends, breaches + 1), 1, 0)"
    daily_deltas = (
        open_intervals.select(
            "booking_location",
            explode_entries(
                [
                    {"day": "begins", "items": "1", "late": "0", "amount": "at_stake"},
                    {
                        "day": "breaches",
                        "items": "0",
                        "late": breach_flag,
                        "amount": "0",
                    },
                    {
                        "day": "ends",
                        "items": "-1",
                        "late": f"-{breach_flag}",
                        "amount": "-at_stake",
                    },
                ]
            ),
        )
        .where(f"day <= {last_day} AND (items != 0 OR late != 0)")
        .groupBy(
            "booking_location", *alias_exprs(since=f"int(greatest(day, {first_day}))")
        )
        .agg(*sums(["items", "late", "amount"]))
    )
    running_window = over(["booking_location"], "since", ROWS_THROUGH_CURRENT)
    running_totals = {
        "open_count": f"sum(items) {running_window}",
        "over_sla_count": f"sum(late) {running_window}",
        "open_amount_chf": f"CAST(sum(amount) {running_window} AS decimal(28,2))",
    }
    valid_until = (
        f"coalesce(lead(since) {over(['booking_location'], 'since')} - 1, {last_day})"
    )
    return (
        daily_deltas.select(
            "booking_location",
            "since",
            *alias_exprs(until=valid_until, **running_totals),
        )
        .where("open_count > 0")
        .select("*", *alias_exprs(day="explode(sequence(since, until))"))
        .select(
            *alias_exprs(date="date_from_unix_date(day)"),
            "booking_location",
            *running_totals,
        )
        # Safe to broadcast: the calendar has one row per day, regardless of fact table size.
        .join(F.broadcast(calendar), "date", "semi")
    )


def compute_ageing(events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Aggregate events open at the cutoff by location, type and age band, with each group's oldest event."""
    cutoff_expr = literal(cutoff)
    when_clauses = " ".join(
        f"WHEN {age_in_days(cutoff_expr)} <= {max_days} THEN '{band}'"
        for band, max_days in AGE_BANDS.items()
    )
    return (
        events.where(is_open(cutoff_expr))
        .groupBy(
            "booking_location",
            "event_type",
            *alias_exprs(age_band=f"CASE {when_clauses} ELSE '{OLDEST_BAND}' END"),
        )
        .agg(
            *alias_exprs(
                open_count="count(*)",
                over_sla_count=f"count_if({is_over_sla(cutoff_expr)})",
                amount_chf_sum=AMOUNT_TOTAL,
                oldest_event_id="min(struct(event_date, event_id)).event_id",
                oldest_age_days=f"max({age_in_days(cutoff_expr)})",
            )
        )
    )
