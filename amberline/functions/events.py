"""Predicates that classify events as clean, open, exceptions or data-quality issues."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from amberline.functions.sql import literal

AGED_AFTER_DAYS = 30
HIGH_AMOUNT_CHF = Decimal(250_000)

HIGH_SEVERITY = "severity IN ('High', 'Critical')"
CLOSED = "status = 'Closed' AND close_date IS NOT NULL"
CLOSED_INCIDENT = f"event_type = 'Incident' AND {CLOSED}"
DAYS_TO_CLOSE = "datediff(close_date, event_date)"
AMOUNT_TOTAL = "CAST(coalesce(sum(amount_chf), 0) AS decimal(28,2))"

# Inconsistencies between dates and status. They distort the backlog but don't fail any quality rule.
LIFECYCLE_CHECKS = {
    "no_event_date": "event_date IS NULL",
    "closed_before_start": "close_date < event_date",
    "closed_without_date": "status = 'Closed' AND close_date IS NULL",
    "dated_but_not_closed": "close_date IS NOT NULL AND status IS DISTINCT FROM 'Closed'",
}


class QualityRule(NamedTuple):
    label: str
    column: str
    fails: str


def quality_rules(cutoff: date) -> tuple[QualityRule, ...]:
    """Return the data-quality rules for raw events. Null dates, amounts and counts are not failures."""
    return (
        QualityRule(
            "Missing BookingLocation", "missing_location", "booking_location IS NULL"
        ),
        QualityRule("Missing Product", "missing_product", "product IS NULL"),
        QualityRule(
            "Future EventDate", "future_date", f"event_date > {literal(cutoff)}"
        ),
        QualityRule("Negative Amount", "negative_amount", "amount_chf < 0"),
        QualityRule(
            "Missing Mandatory Fields",
            "missing_fields",
            "mandatory_fields_missing_count > 0",
        ),
    )


def is_clean(cutoff: date) -> str:
    """Check that an event has a location, a product and a date on or before the cutoff."""
    has_dimensions = "booking_location IS NOT NULL AND product IS NOT NULL"
    return f"({has_dimensions} AND event_date <= {literal(cutoff)})"


def is_open(as_of_date: str) -> str:
    """Check that an event has started but not closed by the end of `as_of_date`, ignoring status."""
    return f"(event_date <= {as_of_date} AND (close_date IS NULL OR close_date > {as_of_date}))"


def age_in_days(as_of_date: str) -> str:
    return f"datediff({as_of_date}, event_date)"


def is_aged(as_of_date: str) -> str:
    return f"{age_in_days(as_of_date)} > {AGED_AFTER_DAYS}"


def is_over_sla(as_of_date: str) -> str:
    return f"{age_in_days(as_of_date)} > sla_days"


def is_overdue(as_of_date: str) -> str:
    return f"due_date < {as_of_date}"


def days_open(cutoff: date) -> str:
    """Return the days from the event date to the close date, or to the cutoff if still open then."""
    return age_in_days(f"least(close_date, {literal(cutoff)})")


def exception_flags(
    as_of_date: str, amount_limit: Decimal = HIGH_AMOUNT_CHF
) -> dict[str, str]:
    """Build the exception flags for an event open on `as_of_date`. Null inputs yield false."""
    conditions = {
        "over_sla": is_over_sla(as_of_date),
        "high_severity": HIGH_SEVERITY,
        "overdue_task": f"event_type = 'Overdue Task' AND {is_overdue(as_of_date)}",
        "missing_fields": "mandatory_fields_missing_count > 0",
        "high_amount": f"amount_chf > {Decimal(amount_limit):f}",
    }
    return {
        flag: f"coalesce({condition}, false)" for flag, condition in conditions.items()
    }


EXCEPTION_FLAGS = tuple(exception_flags("day"))
