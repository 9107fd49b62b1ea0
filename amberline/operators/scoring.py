"""Grading KRI values against thresholds and combining the grades into a risk score."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions import grading
from amberline.functions.dates import month_number, truncate_to_month
from amberline.functions.grading import (
    AMBER,
    IS_GRADABLE,
    RED,
    WEIGHT_UNITS,
    Scorecard,
    Threshold,
)
from amberline.functions.indicators import INDICATORS, IS_KNOWN_KRI
from amberline.functions.sql import sum_of, count_true, literal, alias_exprs, over
from amberline.schemas import GRAIN_KEYS, SLICE_KEYS
from amberline.session import materialize
from amberline.skew.joins import KeySet, join_null_safe, skew_aware_join


def read_scorecard(thresholds: DataFrame) -> Scorecard:
    """Build a scorecard from the valid thresholds of known KRIs.

    Collects at most one row per KRI, plus one extra to detect duplicates.
    """
    rows = (
        _filter_valid_thresholds(thresholds)
        .where(IS_KNOWN_KRI)
        .take(len(INDICATORS) + 1)
    )
    thresholds_by_id = {
        kri_id: Threshold(*threshold) for kri_id, *threshold in sorted(rows)
    }
    if len(thresholds_by_id) < len(rows):
        raise ValueError("the thresholds list a kri_id more than once")
    return Scorecard(thresholds_by_id)


def with_levels(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add each KRI's level to wide-format KRI rows."""
    return kris.select("*", *alias_exprs(**scorecard.levels()))


def with_score(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `risk_score` to wide-format KRI rows."""
    return with_levels(kris, scorecard).select(
        *kris.columns, *alias_exprs(risk_score=scorecard.score())
    )


def compute_risk_scores(
    kris: DataFrame, scorecard: Scorecard, kept: Sequence[str] = GRAIN_KEYS
) -> DataFrame:
    """Return the `kept` columns, risk score and Amber and Red KRI counts for each month and slice."""
    return with_levels(kris, scorecard).select(
        *kept,
        *alias_exprs(
            risk_score=scorecard.score(),
            amber_count=scorecard.count(AMBER),
            red_count=scorecard.count(RED),
        ),
    )


def grade_kris(
    long_kris: DataFrame, thresholds: DataFrame, keep_ungraded: bool = False
) -> DataFrame:
    """Add thresholds, weight, traffic light, points and contribution to long-format KRI rows.

    Null or NaN values and KRIs with a missing weight or threshold cannot be graded. These rows are
    dropped unless `keep_ungraded` is set, in which case their traffic light is null.
    """
    is_gradable = "NOT isnan(value) AND value IS NOT NULL AND weight IS NOT NULL"
    graded = (
        skew_aware_join(
            long_kris,
            _filter_valid_thresholds(thresholds),
            ["kri_id"],
            long_kris.columns,
            "left" if keep_ungraded else "inner",
        )
        .select(
            "*",
            *alias_exprs(grade=f"if({is_gradable}, {grading.level('value')}, NULL)"),
        )
        .select(
            *long_kris.columns,
            "greenmax",
            "ambermax",
            "weight",
            *alias_exprs(
                traffic_light=grading.grade_to_traffic_light("grade"),
                points=grading.grade_to_points("grade"),
                contribution=grading.score_contribution(f"{WEIGHT_UNITS} * grade"),
            ),
        )
    )
    return graded if keep_ungraded else graded.where(is_gradable)


def aggregate_graded_scores(graded: DataFrame) -> DataFrame:
    """Aggregate graded long-format rows into a score per month and slice, without deduplicating."""
    weighted_levels = f"sum({WEIGHT_UNITS} * int(points * {RED}))"
    total_units = f"sum({WEIGHT_UNITS}) FILTER (WHERE points IS NOT NULL)"
    return graded.groupBy(
        *alias_exprs(year_month=truncate_to_month("year_month")), *SLICE_KEYS
    ).agg(
        *alias_exprs(
            graded_count="count(points)",
            ungraded_count="count_if(points IS NULL)",
            amber_count="count_if(points = 0.5)",
            red_count="count_if(points = 1)",
            risk_score=grading.score(weighted_levels, total_units),
        )
    )


def compute_point_in_time_scores(
    kris: DataFrame, threshold_history: DataFrame
) -> DataFrame:
    """Score each month against the threshold versions in effect at month end.

    The as-of lookup is implemented as an equi-join: the history is pivoted to one wide row per month,
    from the first version to the latest, and subsequent months join to the latest row.
    """
    threshold_versions = threshold_history.where(
        f"{IS_KNOWN_KRI} AND valid_from IS NOT NULL"
    )
    latest_month = threshold_versions.agg(
        F.expr(f"coalesce(max({month_number('valid_from')}), 0)")
    ).first()[0]
    level_exprs = {
        kri.level_column: grading.level(
            kri.column, f"{kri.short_name}_greenmax", f"{kri.short_name}_ambermax"
        )
        for kri in INDICATORS
    }
    weighted_levels = sum_of(
        f"{kri.short_name}_units * {kri.level_column}" for kri in INDICATORS
    )
    kri_month = month_number("year_month")
    return (
        kris.select(
            "*",
            *alias_exprs(
                month=f"if({kri_month} > {latest_month}, {latest_month}, {kri_month})"
            ),
        )
        # Safe to broadcast: twelve rows per year, regardless of the number of versions.
        .join(
            F.broadcast(_build_monthly_thresholds(threshold_versions, latest_month)),
            "month",
            "left",
        )
        .select("*", *alias_exprs(**level_exprs))
        .select(
            *GRAIN_KEYS,
            *alias_exprs(
                graded_count="coalesce(graded, 0)",
                red_count=f"if(graded > 0, {count_true(f'{name} = {RED}' for name in level_exprs)}, 0)",
                risk_score=grading.score(weighted_levels, "total_units"),
            ),
        )
    )


def find_restatements(old_graded: DataFrame, new_graded: DataFrame) -> DataFrame:
    """Return the long-format rows added or changed in `new_graded`, with old and new values and traffic lights."""
    join_keys = [*GRAIN_KEYS, "kri_id"]
    # Filter out unaffected months and slices before shuffling the old table.
    old_graded = KeySet.of(
        materialize(new_graded.select(*GRAIN_KEYS).distinct())
    ).candidates(old_graded)
    return (
        join_null_safe(
            new_graded.select(
                *join_keys, *alias_exprs(new_value="value", new_light="traffic_light")
            ),
            old_graded.select(
                *join_keys, *alias_exprs(old_value="value", old_light="traffic_light")
            ),
            join_keys,
            "left",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .select(*join_keys, "old_value", "new_value", "old_light", "new_light")
    )


def _build_monthly_thresholds(
    threshold_versions: DataFrame, latest_month: int
) -> DataFrame:
    """Return one row per `month` up to `latest_month`, with each KRI's month-end thresholds and weight units."""
    version_expr = (
        f"if({IS_GRADABLE}, struct(greenmax, ambermax, {WEIGHT_UNITS} AS units), NULL)"
    )
    # A KRI without a valid version defaults to zero weight and infinite thresholds.
    defaults = {
        "greenmax": literal(math.inf),
        "ambermax": literal(math.inf),
        "units": "0L",
    }
    pivot_exprs = {
        f"{kri.short_name}_{field}": (
            f"coalesce(max(if(kri_id = '{kri.kri_id}', version.{field}, NULL)), {default})"
        )
        for kri in INDICATORS
        for field, default in defaults.items()
    }
    return (
        threshold_versions.groupBy(
            "kri_id", *alias_exprs(since=month_number("valid_from"))
        )
        .agg(
            *alias_exprs(
                version=f"max_by({version_expr}, struct(valid_from, version_id))"
            )
        )
        .select(
            "*",
            *alias_exprs(
                until=f"lead(since, 1, {latest_month + 1}) {over(['kri_id'], 'since')} - 1"
            ),
        )
        .select(
            "kri_id", "version", *alias_exprs(month="explode(sequence(since, until))")
        )
        .groupBy("month")
        .agg(
            *alias_exprs(
                graded="count(version)", total_units="sum(version.units)", **pivot_exprs
            )
        )
    )


def _filter_valid_thresholds(thresholds: DataFrame) -> DataFrame:
    return thresholds.where(IS_GRADABLE).select(
        "kri_id", "greenmax", "ambermax", "weight"
    )
