"""Traffic-light grading and the 0-100 risk score.

A grade is encoded as a level: 0 for Green, 1 for Amber and 2 for Red, which is twice its points.
Weights are fixed-point integers in units of 0.0001. A score's numerator and denominator are then
exact integers, so equal scores produce identical doubles regardless of partitioning.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from amberline.functions.indicators import INDICATORS, Indicator
from amberline.functions.sql import sum_of, count_true, literal

GREEN, AMBER, RED = 0, 1, 2
UNITS_PER_WEIGHT = 10_000

WEIGHT_UNITS = f"bigint(weight * {UNITS_PER_WEIGHT})"
HAS_BOUNDS = "greenmax IS NOT NULL AND NOT isnan(greenmax) AND ambermax IS NOT NULL AND NOT isnan(ambermax)"
IS_GRADABLE = f"{HAS_BOUNDS} AND weight IS NOT NULL"


def level(value: str, greenmax: str = "greenmax", ambermax: str = "ambermax") -> str:
    """Return the level of a value given two inclusive upper bounds. All inputs must be non-null."""
    return (
        f"if({value} <= {greenmax}, {GREEN}, if({value} <= {ambermax}, {AMBER}, {RED}))"
    )


def grade_to_traffic_light(grade: str) -> str:
    return f"CASE {grade} WHEN {GREEN} THEN 'Green' WHEN {AMBER} THEN 'Amber' WHEN {RED} THEN 'Red' END"


def grade_to_points(grade: str) -> str:
    return f"({grade} / {RED})"


def score_contribution(weighted_level: str) -> str:
    """Convert a weighted level (weight units * level) to weighted points (weight * points)."""
    return f"({weighted_level} / {RED * UNITS_PER_WEIGHT})"


def score(weighted_levels: str, total_units: str | int) -> str:
    """Return the weighted mean of the points, scaled to 100, or null if the weights sum to 0.

    Adding zero normalizes the -0.0 that a negative total weight can produce to 0.0.
    """
    return f"(try_divide({100 // RED}D * ({weighted_levels}), {total_units}) + 0D)"


class Threshold(NamedTuple):
    greenmax: float
    ambermax: float
    weight: Decimal


@dataclass(frozen=True)
class Scorecard:
    """Builds scoring expressions for wide-format rows from KRI bounds and weights, keyed by kri_id.

    Grading and scoring are row-wise, so no unpivot or shuffle is needed.
    `prefix` distinguishes multiple sets of level columns in the same row.
    """

    thresholds: Mapping[str, Threshold]

    @property
    def graded(self) -> list[Indicator]:
        return [kri for kri in INDICATORS if kri.kri_id in self.thresholds]

    @property
    def total_units(self) -> int:
        return sum(self.units(kri) for kri in self.graded)

    def units(self, kri: Indicator) -> int:
        """Return the KRI's weight in fixed-point units, or 0 if it is not graded."""
        threshold = self.thresholds.get(kri.kri_id)
        return int(threshold.weight * UNITS_PER_WEIGHT) if threshold else 0

    def bounds(self, kri: Indicator) -> dict[str, str]:
        """Return the KRI's `greenmax` and `ambermax` as SQL literals, or nulls if it is not graded."""
        if threshold := self.thresholds.get(kri.kri_id):
            return {
                "greenmax": literal(threshold.greenmax),
                "ambermax": literal(threshold.ambermax),
            }
        return {"greenmax": "double(NULL)", "ambermax": "double(NULL)"}

    def level(self, kri: Indicator, value: str) -> str:
        """Return the level of `value` given the KRI's bounds, or null if the KRI is not graded."""
        return (
            level(value, **self.bounds(kri))
            if kri.kri_id in self.thresholds
            else "int(NULL)"
        )

    def levels(self, prefix: str = "") -> dict[str, str]:
        """Derive the level column of every KRI from its wide-format value column."""
        return {
            prefix + kri.level_column: self.level(kri, kri.column) for kri in INDICATORS
        }

    def weighted_level(self, kri: Indicator, prefix: str = "") -> str:
        return f"({self.units(kri)}L * {prefix}{kri.level_column})"

    def weighted_levels(self, prefix: str = "") -> str:
        return sum_of(self.weighted_level(kri, prefix) for kri in self.graded)

    def score(self, prefix: str = "") -> str:
        return score(self.weighted_levels(prefix), self.total_units)

    def count(self, grade: int) -> str:
        """Count the KRIs in a row that are at the given level."""
        return count_true(f"{kri.level_column} = {grade}" for kri in self.graded)

    def with_bounds(self, bounds: Iterable[tuple[str, float, float]]) -> "Scorecard":
        """Return a copy with (kri_id, greenmax, ambermax) overrides, keeping the KRIs and weights."""
        overrides = {
            kri_id: Threshold(greenmax, ambermax, self.thresholds[kri_id].weight)
            for kri_id, greenmax, ambermax in bounds
            if kri_id in self.thresholds
        }
        return Scorecard({**self.thresholds, **overrides})
