"""Month-over-month trends in KRIs, traffic lights and scores.

Windows are partitioned by slice, which has one row per month regardless of its event count. They run on
wide-format rows, so a slice's key is shuffled once per month rather than once per KRI.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from amberline.functions import grading
from amberline.functions.dates import month_number
from amberline.functions.grading import RED, Scorecard
from amberline.functions.indicators import INDICATORS, KRI_COLUMNS
from amberline.functions.sql import literal, alias_exprs, explode_entries, over, record
from amberline.operators.scoring import compute_risk_scores, with_levels
from amberline.schemas import DEFAULT_CUTOFF, GRAIN_KEYS, SLICE_KEYS


def compute_score_trend(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute each slice's score and its change from the previous calendar month."""
    return _with_monthly_lags(
        compute_risk_scores(kris, scorecard), ["risk_score"], previous=1
    ).select(
        *GRAIN_KEYS,
        "risk_score",
        *alias_exprs(
            previous_score="previous.risk_score",
            score_change="risk_score - previous.risk_score",
        ),
    )


def compute_kri_trend(kris: DataFrame) -> DataFrame:
    """Compute the month-over-month and year-over-year change in each KRI value."""
    comparisons = (
        {
            "kri_id": literal(kri.kri_id),
            "value": kri.column,
            "previous_value": f"previous.{kri.column}",
            "month_change": f"{kri.column} - previous.{kri.column}",
            "year_ago_value": f"year_ago.{kri.column}",
            "year_change": f"{kri.column} - year_ago.{kri.column}",
        }
        for kri in INDICATORS
    )
    return _with_monthly_lags(kris, KRI_COLUMNS, previous=1, year_ago=12).select(
        *GRAIN_KEYS, explode_entries(comparisons)
    )


def compute_score_changes(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return the KRIs whose traffic light changed from the previous month, with their score impact."""
    return (
        _pair_consecutive_months(kris, scorecard)
        .where("to_level != from_level")
        .select(
            *GRAIN_KEYS,
            "kri_id",
            *alias_exprs(
                previous_light=grading.grade_to_traffic_light("from_level"),
                traffic_light=grading.grade_to_traffic_light("to_level"),
                score_effect=grading.score(
                    "units * (to_level - from_level)", scorecard.total_units
                ),
            ),
        )
    )


def count_light_transitions(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Count each KRI's traffic light transitions between consecutive months, including unchanged lights."""
    return (
        _pair_consecutive_months(kris, scorecard)
        .groupBy("kri_id", "from_level", "to_level")
        .agg(*alias_exprs(move_count="count(*)"))
        .select(
            "kri_id",
            *alias_exprs(
                from_light=grading.grade_to_traffic_light("from_level"),
                to_light=grading.grade_to_traffic_light("to_level"),
            ),
            "move_count",
            *alias_exprs(
                share=f"move_count / sum(move_count) {over(['kri_id', 'from_level'])}"
            ),
        )
    )


def find_red_streaks(
    kris: DataFrame,
    scorecard: Scorecard,
    cutoff: date = DEFAULT_CUTOFF,
    min_months: int = 2,
) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months in which a slice's KRI is Red."""
    series_keys = [*SLICE_KEYS, "kri_id"]
    kri_entries = (
        {"kri_id": literal(kri.kri_id), "value": kri.column, "grade": kri.level_column}
        for kri in INDICATORS
    )
    # Gaps and islands: month number minus row number is constant within a streak.
    streak_id = (
        f"{month_number('year_month')} - row_number() {over(series_keys, 'year_month')}"
    )
    return (
        with_levels(kris.where("year_month IS NOT NULL"), scorecard)
        .select(*GRAIN_KEYS, explode_entries(kri_entries))
        .where(f"grade = {RED}")
        .select("*", *alias_exprs(run=streak_id))
        .groupBy(*series_keys, "run")
        .agg(
            *alias_exprs(
                first_month="min(year_month)",
                last_month="max(year_month)",
                month_count="int(count(*))",
                peak_value="max(value)",
                ongoing=f"bool_or(year_month = {literal(cutoff.replace(day=1))})",
            )
        )
        .where(f"month_count >= {min_months}")
        .drop("run")
    )


def _with_monthly_lags(
    df: DataFrame, columns: Iterable[str], **month_offsets: int
) -> DataFrame:
    """Add one struct per keyword with the slice's `columns` lagged by that many calendar months.

    The struct is null if the slice has no row for that month.
    """
    lag_exprs = {
        name: f"first({record(columns)}) "
        + over(
            SLICE_KEYS,
            "month",
            f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING",
        )
        for name, offset in month_offsets.items()
    }
    return (
        df.where("year_month IS NOT NULL")
        .select("*", *alias_exprs(month=month_number("year_month")))
        .select("*", *alias_exprs(**lag_exprs))
    )


def _pair_consecutive_months(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return one row per slice, graded KRI and pair of consecutive months, keyed by the later month."""
    transitions = (
        {
            "kri_id": literal(kri.kri_id),
            "from_level": f"previous.{kri.level_column}",
            "to_level": kri.level_column,
            "units": f"{scorecard.units(kri)}L",
        }
        for kri in INDICATORS
    )
    return (
        _with_monthly_lags(
            with_levels(kris, scorecard), list(scorecard.levels()), previous=1
        )
        .select(*GRAIN_KEYS, explode_entries(transitions))
        .where("from_level IS NOT NULL")
    )
