"""Predicted probabilities of SLA breaches, substantiated complaints and Red KRIs in the next month.

Each model trains on rows dated before `split` and scores rows dated on or after it. Features use only
information available at prediction time.
"""

from datetime import date

from pyspark.sql import DataFrame

from amberline.functions.dates import month_number
from amberline.functions.events import DAYS_TO_CLOSE, is_over_sla
from amberline.functions.grading import RED, Scorecard
from amberline.functions.indicators import INDICATORS
from amberline.functions.sql import (
    ROWS_THROUGH_CURRENT,
    literal,
    alias_exprs,
    explode_entries,
    over,
)
from amberline.models.classifier import with_predicted_probability
from amberline.operators.scoring import with_levels
from amberline.schemas import DEFAULT_CUTOFF, GRAIN_KEYS, SLICE_KEYS
from amberline.session import materialize

DEFAULT_SPLIT_DATE = date(2025, 7, 1)

_COMPLAINT_FEATURES = {
    "severity": "severity",
    "root_cause": "root_cause",
    "is_repeat": "is_repeat",
    "magnitude": "floor(log10(1 + abs(amount_chf)))",
}
_BREACH_FEATURES = {
    "event_type": "event_type",
    "sla_days": "sla_days",
    "type_and_sla": "struct(event_type, sla_days)",
    "severity": "severity",
    "root_cause": "root_cause",
    "team": "team",
    "source_system": "source_system",
    "incomplete": "mandatory_fields_missing_count > 0",
}
_RED_FEATURES = {
    "kri_id": "kri_id",
    "kri_and_grade": "struct(kri_id, grade)",
    "red_tenths": "red_tenths",
    "usual_grade": "usual_grade",
    "recent_grade": "recent_grade",
    "strain_band": "strain_band",
}


def sla_breaches(
    events: DataFrame, split: date = DEFAULT_SPLIT_DATE, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the SLA breach probability for events whose SLA expired before the cutoff."""
    labelled_events = events.where(is_over_sla(literal(cutoff))).select(
        "*", *alias_exprs(breached=f"close_date IS NULL OR {DAYS_TO_CLOSE} > sla_days")
    )
    scored = with_predicted_probability(
        *_split_by_date(labelled_events, "event_date", split),
        _BREACH_FEATURES,
        "breached",
    )
    return scored.select(
        "event_id", "breached", *alias_exprs(breach_probability="probability")
    )


def complaint_outcomes(
    events: DataFrame, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Predict the probability that a complaint is substantiated, whether or not its outcome is known."""
    complaints = events.where("event_type = 'Complaint'").select(
        "*",
        *alias_exprs(
            substantiated="CASE is_substantiated WHEN 1 THEN true WHEN 0 THEN false END"
        ),
    )
    scored = with_predicted_probability(
        *_split_by_date(complaints, "event_date", split),
        _COMPLAINT_FEATURES,
        "substantiated",
    )
    return scored.select("event_id", "substantiated", "probability")


def red_next_month(
    kris: DataFrame,
    scorecard: Scorecard,
    split: date = DEFAULT_SPLIT_DATE,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that a slice's KRI is Red next month, given its history to date."""
    series_keys = [*SLICE_KEYS, "kri_id"]
    kri_entries = (
        {
            "kri_id": literal(kri.kri_id),
            "grade": kri.level_column,
            "strain": f"try_divide({kri.column}, {scorecard.bounds(kri)['ambermax']})",
        }
        for kri in INDICATORS
    )

    def month_window(start: str, end: str) -> str:
        return over(series_keys, "month", f"RANGE BETWEEN {start} AND {end}")

    running_window = over(series_keys, "month", ROWS_THROUGH_CURRENT)
    history = materialize(
        with_levels(kris.where(f"year_month <= {literal(cutoff)}"), scorecard)
        # Repartition before exploding, to shuffle one row per slice and month instead of thirteen.
        .repartition(*SLICE_KEYS)
        .select(
            *GRAIN_KEYS,
            *alias_exprs(month=month_number("year_month")),
            explode_entries(kri_entries),
        )
        .where("grade IS NOT NULL")
        .select(
            *GRAIN_KEYS,
            "kri_id",
            "grade",
            *alias_exprs(
                red_next_month=f"first(grade) {month_window('1 FOLLOWING', '1 FOLLOWING')} = {RED}",
                red_tenths=f"int(10 * (count_if(grade = {RED}) {running_window} + 0.3D) / (count(*) {running_window} + 2))",
                usual_grade=f"int(3 * avg(grade) {running_window})",
                recent_grade=f"int(3 * avg(grade) {month_window('2 PRECEDING', 'CURRENT ROW')})",
                strain_band="int(floor(2 * log2(least(greatest(strain, 0.25D), 4D))))",
            ),
        )
    )
    scored = with_predicted_probability(
        *_split_by_date(history, "year_month", split), _RED_FEATURES, "red_next_month"
    )
    return scored.select(
        *GRAIN_KEYS,
        "kri_id",
        "red_next_month",
        *alias_exprs(red_probability="probability"),
    )


def _split_by_date(
    df: DataFrame, date_column: str, split: date
) -> tuple[DataFrame, DataFrame]:
    return df.where(f"{date_column} < {literal(split)}"), df.where(
        f"{date_column} >= {literal(split)}"
    )
