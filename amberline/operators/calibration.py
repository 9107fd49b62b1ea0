"""Calibrate thresholds from the distribution of KRI values, and evaluate current thresholds and weights."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions import grading
from amberline.functions.dates import month_number, quarter_label
from amberline.functions.grading import AMBER, GREEN, RED, Scorecard
from amberline.functions.indicators import INDICATORS, KRI_COLUMNS
from amberline.functions.sql import (
    all_not_null,
    pushdown_barrier,
    count_true,
    literal,
    alias_exprs,
    explode_entries,
)
from amberline.operators.indicators import to_long
from amberline.operators.percentiles import compute_kri_percentiles
from amberline.operators.scoring import with_levels
from amberline.schemas import GRAIN_KEYS, THRESHOLDS
from amberline.session import materialize
from amberline.skew.joins import skew_aware_join
from amberline.skew.ordering import with_running_totals

GREEN_PERCENTILE, AMBER_PERCENTILE = 50, 85
# The sketch's relative rank error is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

_ALL_MONTHS = "array(0)"


def calibrate(
    kris: DataFrame,
    green_pct: int = GREEN_PERCENTILE,
    amber_pct: int = AMBER_PERCENTILE,
) -> DataFrame:
    """Compute `greenmax` and `ambermax` as exact, interpolated percentiles of all values of each KRI."""
    return compute_kri_percentiles(
        _materialize_kri_values(kris), _ALL_MONTHS, [green_pct, amber_pct]
    ).select(
        "kri_id",
        "value_count",
        *alias_exprs(greenmax=f"p{green_pct}", ambermax=f"p{amber_pct}"),
    )


def build_proposed_thresholds(bounds: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Build a threshold table from the new bounds and the current weights and descriptions."""
    new_bounds = bounds.select("kri_id", "greenmax", "ambermax")
    current_attributes = thresholds.drop("greenmax", "ambermax")
    return new_bounds.join(current_attributes, "kri_id", "left").select(
        *THRESHOLDS.columns
    )


def apply_proposed_weights(
    proposed_weights: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the threshold table with each KRI's weight replaced by its `proposed_weight`, if any."""
    return (
        thresholds.join(proposed_weights, "kri_id", "left")
        .withColumn("weight", F.coalesce("proposed_weight", "weight"))
        .select(*THRESHOLDS.columns)
    )


def calibrate_approximately(
    kris: DataFrame,
    green_pct: int = GREEN_PERCENTILE,
    amber_pct: int = AMBER_PERCENTILE,
) -> DataFrame:
    """Estimate firm-wide and per-product thresholds in a single pass using mergeable quantile sketches."""
    quantiles = f"array({green_pct / 100}D, {amber_pct / 100}D)"
    sketches = {
        kri.short_name: f"percentile_approx({kri.column}, {quantiles}, {SKETCH_ACCURACY})"
        for kri in INDICATORS
    }
    estimates = kris.rollup("product").agg(
        *alias_exprs(
            scope="if(grouping(product) = 1, 'all', 'product')",
            value_count="count(*)",
            **sketches,
        )
    )
    return to_long(estimates.where("value_count > 0")).select(
        "kri_id",
        "scope",
        "product",
        "value_count",
        *alias_exprs(greenmax="value[0]", ambermax="value[1]"),
    )


def compute_threshold_drift(
    kris: DataFrame,
    thresholds: DataFrame,
    green_pct: int = GREEN_PERCENTILE,
    amber_pct: int = AMBER_PERCENTILE,
) -> DataFrame:
    """Calibrate thresholds separately for each quarter and compute their drift from the current ones."""
    values = _materialize_kri_values(kris.where("year_month IS NOT NULL"))
    return (
        compute_kri_percentiles(
            values, f"array({quarter_label('year_month')})", [green_pct, amber_pct]
        )
        .join(thresholds, "kri_id", "left")
        .select(
            "kri_id",
            *alias_exprs(quarter="period"),
            "value_count",
            *alias_exprs(new_greenmax=f"p{green_pct}", new_ambermax=f"p{amber_pct}"),
            "greenmax",
            "ambermax",
            *alias_exprs(
                green_drift=f"p{green_pct} - greenmax",
                amber_drift=f"p{amber_pct} - ambermax",
            ),
        )
    )


def backtest(
    kris: DataFrame,
    history_months: int = 12,
    green_pct: int = GREEN_PERCENTILE,
    amber_pct: int = AMBER_PERCENTILE,
) -> DataFrame:
    """Count each month's grades under thresholds calibrated on the preceding `history_months`."""
    values = _materialize_kri_values(kris.where("year_month IS NOT NULL"))
    month = month_number("year_month")
    following_months = f"sequence({month} + 1, {month} + {history_months})"
    bounds = compute_kri_percentiles(
        values, following_months, [green_pct, amber_pct]
    ).select(
        "kri_id",
        "period",
        *alias_exprs(
            history_count="value_count",
            greenmax=f"p{green_pct}_floor",
            ambermax=f"p{amber_pct}_floor",
        ),
    )
    grade = grading.level("value")
    return (
        values.select("*", *alias_exprs(period=month))
        # Safe to broadcast: one row per KRI and month.
        .join(F.broadcast(bounds), ["kri_id", "period"])
        .groupBy("kri_id", "year_month", "history_count", "greenmax", "ambermax")
        .agg(
            *alias_exprs(
                green_count=f"count_if({grade} = {GREEN})",
                amber_count=f"count_if({grade} = {AMBER})",
                red_count=f"count_if({grade} = {RED})",
            )
        )
    )


def rescore(
    kris: DataFrame,
    scorecard: Scorecard,
    green_pct: int = GREEN_PERCENTILE,
    amber_pct: int = AMBER_PERCENTILE,
) -> DataFrame:
    """Compute each score under the current and recalibrated thresholds, and count the grade changes."""
    kris = materialize(kris)
    bounds = compute_kri_percentiles(to_long(kris), _ALL_MONTHS, [green_pct, amber_pct])
    new_scorecard = scorecard.with_bounds(
        bounds.select("kri_id", f"p{green_pct}_floor", f"p{amber_pct}_floor").take(
            len(INDICATORS)
        )
    )
    level_columns = [kri.level_column for kri in scorecard.graded]
    return kris.select(
        *GRAIN_KEYS, *alias_exprs(**scorecard.levels(), **new_scorecard.levels("new_"))
    ).select(
        *GRAIN_KEYS,
        *alias_exprs(
            current_score=scorecard.score(),
            new_score=new_scorecard.score("new_"),
            lights_worse=count_true(
                f"new_{column} > {column}" for column in level_columns
            ),
            lights_better=count_true(
                f"new_{column} < {column}" for column in level_columns
            ),
        ),
    )


def compute_weight_sensitivity(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute the leave-one-out sensitivity of each month's scores to each KRI."""
    kri_entries = (
        {
            "kri_id": literal(kri.kri_id),
            "own_part": scorecard.weighted_level(kri),
            "other_units": f"{scorecard.total_units - scorecard.units(kri)}L",
        }
        for kri in INDICATORS
    )
    return (
        with_levels(kris, scorecard)
        .select(
            pushdown_barrier(
                "year_month", *scorecard.levels(), all_parts=scorecard.weighted_levels()
            )
        )
        .select("year_month", "all_parts", explode_entries(kri_entries))
        .select(
            "year_month",
            "kri_id",
            *alias_exprs(
                usual=grading.score("all_parts", scorecard.total_units),
                reduced=grading.score("all_parts - own_part", "other_units"),
            ),
        )
        .where(all_not_null(["usual", "reduced"]))
        .groupBy("year_month", "kri_id")
        .agg(
            *alias_exprs(
                slice_count="count(*)",
                mean_score_without="avg(reduced)",
                mean_abs_shift="avg(abs(reduced - usual))",
                max_abs_shift="max(abs(reduced - usual))",
            )
        )
    )


def compute_rank_correlations(kris: DataFrame) -> DataFrame:
    """Compute pairwise Spearman correlations between KRIs, excluding rows with a null month or slice key.

    Ties get their average rank. Ranks are computed over distinct values and centred on zero, so a
    single aggregation of their products gives all coefficients.
    """
    wide_values = kris.where(all_not_null(GRAIN_KEYS)).select(
        *alias_exprs(row_id="monotonically_increasing_id()"), *KRI_COLUMNS
    )
    values = to_long(materialize(wide_values))
    value_counts = values.groupBy("kri_id", "value").agg(*alias_exprs(ties="count(*)"))
    ranks = materialize(
        with_running_totals(value_counts, ["kri_id"], ["value"], seen="ties").select(
            "kri_id", "value", *alias_exprs(rank="seen - (ties + seen_overall) / 2")
        )
    )
    kri_ids = [kri.kri_id for kri in INDICATORS]
    rank_products = {
        f"{a}_{b}": f"sum({a} * {b})"
        for a, b in combinations_with_replacement(kri_ids, 2)
    }
    pairs = (
        {
            "kri_a": literal(a),
            "kri_b": literal(b),
            "joint": f"{a}_{b}",
            "apart": f"{a}_{a} * {b}_{b}",
        }
        for a, b in combinations(kri_ids, 2)
    )
    coefficient = "if(apart > 0, greatest(-1D, least(1D, joint / sqrt(apart))), NULL)"
    return (
        skew_aware_join(values, ranks, ["kri_id", "value"], spread_by=["row_id"])
        .groupBy("row_id")
        .agg(
            *alias_exprs(
                **{
                    kri_id: f"max(if(kri_id = '{kri_id}', rank, NULL))"
                    for kri_id in kri_ids
                }
            )
        )
        .agg(*alias_exprs(row_count="count(*)", **rank_products))
        .select("row_count", explode_entries(pairs))
        .select(
            "kri_a", "kri_b", "row_count", *alias_exprs(rank_correlation=coefficient)
        )
    )


def _materialize_kri_values(kris: DataFrame) -> DataFrame:
    """Materialize the monthly KRI values without slice keys and return them in long format."""
    return to_long(materialize(kris.select("year_month", *KRI_COLUMNS)))
