"""Fit KRI weights so that the risk score predicts future losses.

The target, `harm`, is a slice's realised loss per 1,000 transactions over the following months,
log-transformed so that one outlier doesn't dominate. Weights come from a non-negative regression of the
target on the KRIs' points, regularised towards the current weights. The latest months are held out to
check whether the proposed weights perform better out of sample.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amberline.functions.dates import month_number
from amberline.functions.grading import UNITS_PER_WEIGHT, Scorecard
from amberline.functions.sql import literal, alias_exprs
from amberline.schemas import DEFAULT_CUTOFF

HOLDOUT_MONTHS = 6
# Strength of the prior (the current weights), as an equivalent number of slice-month rows.
PRIOR_ROWS = 200
# Every KRI retains this share of its weight, since KRIs also monitor risks other than losses.
RETAINED_SHARE = 0.25

_RESULT_SCHEMA = pa.schema(
    {
        "kri_id": pa.string(),
        "current_weight": pa.decimal128(9, 4),
        "proposed_weight": pa.decimal128(9, 4),
        "harm_correlation": pa.float64(),
        "learning_rows": pa.int64(),
        "held_out_rows": pa.int64(),
        "current_score_correlation": pa.float64(),
        "proposed_score_correlation": pa.float64(),
    }
)


def propose_weights(
    cases: DataFrame,
    scorecard: Scorecard,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_months: int = 3,
) -> DataFrame:
    """Return the current and proposed weight of each graded KRI; both sets have the same total.

    `cases` holds KRI components and future losses, as returned by `operators.losses.with_future_losses`.
    `harm_correlation` correlates the KRI's own points with the target on the training set. The two score
    correlations use the overall score on the holdout set, and are the same on every row.
    """
    level_columns = [kri.level_column for kri in scorecard.graded]
    labelled_cases = _build_labelled_cases(cases, scorecard, cutoff, horizon_months)
    train_moments, holdout_moments = _Moments.of(
        labelled_cases, [*level_columns, "harm"]
    )
    current_weights = np.array(
        [scorecard.units(kri) for kri in scorecard.graded], dtype=float
    )
    proposed_weights = _fit_weights(train_moments, current_weights)
    rows = [
        {
            "kri_id": kri.kri_id,
            "current_weight": Decimal(int(current_weights[i])) / UNITS_PER_WEIGHT,
            "proposed_weight": Decimal(int(proposed_weights[i])) / UNITS_PER_WEIGHT,
            "harm_correlation": train_moments.correlation(
                np.eye(len(current_weights))[i]
            ),
            "learning_rows": train_moments.count,
            "held_out_rows": holdout_moments.count,
            "current_score_correlation": holdout_moments.correlation(current_weights),
            "proposed_score_correlation": holdout_moments.correlation(proposed_weights),
        }
        for i, kri in enumerate(scorecard.graded)
    ]
    return cases.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def _build_labelled_cases(
    cases: DataFrame, scorecard: Scorecard, cutoff: date, horizon_months: int
) -> DataFrame:
    """Return each case's KRI levels, target and holdout flag. Net recoveries count as zero loss."""
    levels = {
        kri.level_column: scorecard.level(kri, kri.formula())
        for kri in scorecard.graded
    }
    target = "log1p(1000 * greatest(double(later_loss_chf), 0) / later_transactions)"
    age = f"{month_number(literal(cutoff))} - {horizon_months} - {month_number('year_month')}"
    return (
        cases.select(*alias_exprs(**levels, harm=target, age=age)).select(
            "*", *alias_exprs(held_out=f"age < {HOLDOUT_MONTHS}")
        )
        # Leave a gap between training and holdout months to prevent leakage from overlapping loss windows.
        .where(f"held_out OR age >= {HOLDOUT_MONTHS + horizon_months - 1}")
    )


@dataclass(frozen=True)
class _Moments:
    """The case count and the covariance matrix of the KRI levels and the target (last row and column)."""

    count: int
    covariance: np.ndarray

    @classmethod
    def of(cls, cases: DataFrame, columns: list[str]) -> tuple["_Moments", "_Moments"]:
        """Compute the training and holdout moments in a single aggregation."""
        terms = ["1L", *columns]
        products = ", ".join(
            f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
        )
        totals = dict(
            cases.groupBy("held_out")
            .agg(*alias_exprs(totals=f"array({products})"))
            .take(2)
        )

        def build_moments(is_holdout: bool) -> _Moments:
            sums = np.zeros((len(terms), len(terms)))
            sums[np.triu_indices(len(terms))] = totals.get(is_holdout, 0)
            means = (sums + np.triu(sums, 1).T) / max(sums[0, 0], 1)
            return cls(
                int(sums[0, 0]), means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
            )

        return build_moments(False), build_moments(True)

    def correlation(self, weights: np.ndarray) -> float | None:
        """Return the correlation of the weighted score with the target, or None if either is constant."""
        variance_product = (
            weights @ self.covariance[:-1, :-1] @ weights * self.covariance[-1, -1]
        )
        return (
            float(weights @ self.covariance[:-1, -1] / np.sqrt(variance_product))
            if variance_product > 1e-12
            else None
        )


def _fit_weights(moments: _Moments, current_weights: np.ndarray) -> np.ndarray:
    """Fit weights in whole units, preserving the total. Return `current_weights` if no KRI is predictive."""
    feature_cov = moments.covariance[:-1, :-1]
    target_cov = moments.covariance[:-1, -1]
    if current_weights.sum() <= 0 or moments.correlation(current_weights) is None:
        return current_weights
    prior = current_weights * max(
        current_weights
        @ target_cov
        / (current_weights @ feature_cov @ current_weights),
        0,
    )
    ridge_penalty = PRIOR_ROWS / moments.count * feature_cov.diagonal().mean()
    hessian = feature_cov + ridge_penalty * np.eye(len(current_weights))
    linear_term = target_cov + ridge_penalty * prior

    weights = np.maximum(prior, 0)
    for _ in range(200):
        for i in range(len(weights)):
            weights[i] = max(
                weights[i] + (linear_term[i] - hessian[i] @ weights) / hessian[i, i], 0
            )
    if not weights.any():
        return current_weights
    blended = (
        RETAINED_SHARE * current_weights
        + (1 - RETAINED_SHARE) * weights / weights.sum() * current_weights.sum()
    )
    # Differencing the rounded cumulative sums keeps the overall total exact.
    return np.diff(np.rint(blended.cumsum()), prepend=0)
