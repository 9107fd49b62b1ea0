"""Expected incident counts for a slice, given its volume, location, team, product and month.

Expected incidents are the transaction count times one factor for each of the four dimensions. The factors come
from iterative proportional fitting: each is rescaled in turn until expected and actual totals match for every
location, team, product and month. This is the maximum-likelihood fit of the Poisson model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import all_not_null, alias_exprs, over, sums
from amberline.schemas import GRAIN_KEYS
from amberline.session import materialize

# The fit has converged when totals differ by at most the relative tolerance plus the absolute one (in incidents).
RELATIVE_TOLERANCE = 0.0004
ABSOLUTE_TOLERANCE = 0.04
MAX_SWEEPS = 2_000
_PASSES_PER_SWEEP = 20

# Location cardinality grows with the business. The number of segments (combinations of these keys) doesn't.
_SEGMENT_KEYS = ["team", "product", "year_month"]


def expected_incidents(components: DataFrame) -> DataFrame:
    """Add `expected_incidents` to each month and slice that has transactions and no null key."""
    facts = materialize(
        components.where(
            f"{all_not_null(GRAIN_KEYS)} AND transactions_count > 0"
        ).select(*GRAIN_KEYS, "transactions_count", "incidents")
    )
    segments = facts.groupBy(*_SEGMENT_KEYS).agg(*sums(["incidents"])).toArrow()
    return (
        _fit_by_segments(facts, segments)
        if segments.num_rows
        else facts.selectExpr("*", "0D AS expected_incidents")
    )


def _fit_by_segments(facts: DataFrame, segments: pa.Table) -> DataFrame:
    """Fit the model with one pass over `facts` per sweep, without reshuffling the rows.

    Given the segment factors, each location factor depends only on that location's rows. Each pass returns the
    expected total per segment, which is then used to fit the other three factors jointly.
    """
    fit = SegmentFit(
        [
            segments[key].combine_chunks().dictionary_encode().indices.to_numpy()
            for key in _SEGMENT_KEYS
        ],
        segments["incidents"].to_numpy(),
    )
    indexed_segments = segments.select(_SEGMENT_KEYS).append_column(
        "segment", pa.array(range(segments.num_rows))
    )
    window = over(["booking_location"])
    exposure = "transactions_count * factor"
    expected_expr = f"coalesce(try_divide({exposure}, sum({exposure}) {window}) * sum(incidents) {window}, 0D)"

    def with_expected(df: DataFrame) -> DataFrame:
        factors = facts.sparkSession.createDataFrame(
            indexed_segments.append_column("factor", [fit.factors])
        )
        return df.join(F.broadcast(factors), _SEGMENT_KEYS).select(
            *facts.columns, "segment", *alias_exprs(expected_incidents=expected_expr)
        )

    # AQE doesn't coalesce cached partitions, so use the number of input files as the partition count.
    by_location = (
        facts.repartition(len(facts.inputFiles()), "booking_location")
        .sortWithinPartitions("booking_location")
        .persist()
    )
    try:
        for _ in range(MAX_SWEEPS):
            totals = (
                with_expected(by_location)
                .groupBy("segment")
                .sum("expected_incidents")
                .toArrow()
            )
            expected = np.bincount(totals[0].to_numpy(), totals[1].to_numpy())
            if fit.agrees(expected):
                return with_expected(facts).drop("segment")
            fit.improve(expected)
    finally:
        by_location.unpersist()
    raise RuntimeError(f"expected incidents did not settle in {MAX_SWEEPS} sweeps")


class SegmentFit:
    """Fitting state for the segment factors, each the product of a team, a product and a month factor.

    `margins` holds each segment's team, product and month as integer codes.
    """

    def __init__(self, margins: list[np.ndarray], incidents: np.ndarray):
        self._totals = [(margin, np.bincount(margin, incidents)) for margin in margins]
        self.factors = self._last_fit = np.ones(len(incidents))
        self._streak = 0

    def agrees(self, expected: np.ndarray) -> bool:
        """Return whether the segments' expected incidents match all marginal totals within tolerance."""
        return all(
            np.allclose(
                np.bincount(margin, expected),
                actual,
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
            )
            for margin, actual in self._totals
        )

    def improve(self, expected: np.ndarray) -> None:
        """Rescale the factors, given the expected incidents under the current fit."""
        correction = np.ones_like(expected)
        for margin, actual in self._totals * _PASSES_PER_SWEEP:
            correction *= _safe_divide(
                actual, np.bincount(margin, expected * correction)
            )[margin]
        fitted = self.factors * correction
        step_ratio = _safe_divide(fitted, self._last_fit)
        # Plain sweeps converge slowly when teams and locations are nearly collinear. Apply momentum, and
        # restart it whenever the correction no longer points in the direction of the current step.
        self._streak = (
            self._streak + 1
            if (expected * (correction - 1)) @ (step_ratio - 1) > 0
            else 1
        )
        self.factors = fitted * step_ratio ** ((self._streak - 1) / (self._streak + 2))
        self._last_fit = fitted


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=denominator > 0
    )
