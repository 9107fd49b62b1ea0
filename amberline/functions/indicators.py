"""Key risk indicator (KRI) definitions.

Every KRI is a ratio of two additive components. Components can be summed over any set of slices or
months before the ratio is computed, so reports can roll up without averaging rates.
"""

from dataclasses import dataclass

from amberline.functions.events import (
    CLOSED_INCIDENT,
    DAYS_TO_CLOSE,
    is_aged,
    is_over_sla,
    is_overdue,
)


def _started_event_component(event_type: str, increment: str = "1") -> str:
    return f"if(begun AND event_type = '{event_type}', {increment}, 0)"


def _open_event_component(event_type: str, condition: str) -> str:
    return f"if(still_open AND event_type = '{event_type}' AND {condition}, 1, 0)"


# Each event's contribution to the monthly totals. `begun` is true if the event started in that month,
# and `still_open` is true if it was open on the month's last day, `month_end`.
EVENT_COMPONENTS = {
    "incidents": _started_event_component("Incident"),
    "open_incidents_over_30": _open_event_component("Incident", is_aged("month_end")),
    "complaints": _started_event_component("Complaint"),
    "substantiated_complaints": _started_event_component(
        "Complaint", "coalesce(is_substantiated, 0)"
    ),
    "processing_errors": _started_event_component("Processing Error"),
    "open_items_over_sla": f"if(still_open AND {is_over_sla('month_end')}, 1, 0)",
    "overdue_tasks": _open_event_component("Overdue Task", is_overdue("month_end")),
    "kyc_overdue": _open_event_component("KYC Review Overdue", is_overdue("month_end")),
    "high_risk_txns": _started_event_component("High-Risk Transaction"),
    "recon_breaks": _started_event_component("Reconciliation Break"),
    "limit_breaches": _started_event_component("Limit Breach"),
    "dq_issues": _started_event_component("Data Quality Issue"),
    "closed_incidents": f"if(begun AND {CLOSED_INCIDENT}, 1, 0)",
    "closure_days": f"if(begun AND {CLOSED_INCIDENT}, {DAYS_TO_CLOSE}, 0)",
}
VOLUME_COMPONENTS = ("transactions_count", "clients_count")
COMPONENTS = (*VOLUME_COMPONENTS, *EVENT_COMPONENTS)


def rate(numerator: str, denominator: str, scale: int | str) -> str:
    """Return a scaled ratio as a double, or 0 if the denominator is null or not positive.

    Divide before scaling: the reverse order can differ in the last bit, which changes the grade
    of a value that falls exactly on a bound.
    """
    return f"coalesce({numerator} / if({denominator} > 0, {denominator}, NULL) * {scale}, 0D)"


@dataclass(frozen=True)
class Indicator:
    """A KRI definition: its wide-format column and its numerator and denominator components."""

    column: str
    numerator: str
    denominator: str
    scale: int = 1

    @property
    def short_name(self) -> str:
        return self.column[: len("kri_00")]

    @property
    def kri_id(self) -> str:
        return self.short_name.upper()

    @property
    def level_column(self) -> str:
        """The name of this KRI's grade column in wide-format tables."""
        return f"{self.short_name}_level"

    @property
    def evidence(self) -> str:
        """The component that is non-zero for exactly the events that contribute to this KRI."""
        return (
            self.denominator if self.denominator in EVENT_COMPONENTS else self.numerator
        )

    def formula(self, prefix: str = "") -> str:
        """Build the KRI expression from component columns. `prefix` applies to event components only."""
        numerator, denominator = (
            prefix + name if name in EVENT_COMPONENTS else name
            for name in (self.numerator, self.denominator)
        )
        return rate(numerator, denominator, self.scale)


_PER_1K_TXN = ("transactions_count", 1_000)
_PER_10K_CLIENTS = ("clients_count", 10_000)

INCIDENT_RATE = Indicator("kri_01_incident_rate_per_1k_txn", "incidents", *_PER_1K_TXN)
INDICATORS = (
    INCIDENT_RATE,
    Indicator(
        "kri_02_aged_open_inc_over30_per_10k_clients",
        "open_incidents_over_30",
        *_PER_10K_CLIENTS,
    ),
    Indicator("kri_03_complaint_rate_per_10k_clients", "complaints", *_PER_10K_CLIENTS),
    Indicator(
        "kri_04_substantiated_complaints_per_10k_clients",
        "substantiated_complaints",
        *_PER_10K_CLIENTS,
    ),
    Indicator(
        "kri_05_processing_error_rate_per_1k_txn", "processing_errors", *_PER_1K_TXN
    ),
    Indicator(
        "kri_06_open_items_over_sla_per_10k_clients",
        "open_items_over_sla",
        *_PER_10K_CLIENTS,
    ),
    Indicator(
        "kri_07_overdue_tasks_per_10k_clients", "overdue_tasks", *_PER_10K_CLIENTS
    ),
    Indicator("kri_08_kyc_overdue_per_10k_clients", "kyc_overdue", *_PER_10K_CLIENTS),
    Indicator("kri_09_high_risk_txn_per_1k_txn", "high_risk_txns", *_PER_1K_TXN),
    Indicator("kri_10_recon_breaks_per_1k_txn", "recon_breaks", *_PER_1K_TXN),
    Indicator("kri_11_limit_breaches_per_1k_txn", "limit_breaches", *_PER_1K_TXN),
    Indicator("kri_12_dq_issues_per_1k_txn", "dq_issues", *_PER_1K_TXN),
    Indicator("kri_13_avg_incident_closure_days", "closure_days", "closed_incidents"),
)
KRI_COLUMNS = tuple(kri.column for kri in INDICATORS)
IS_KNOWN_KRI = f"kri_id IN {tuple(kri.kri_id for kri in INDICATORS)}"
