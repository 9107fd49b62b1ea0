"""Rollups of KRIs and scores to coarser grains than slice and month.

Components are summed before rates are computed, so each slice is weighted by its size.
"""

from pyspark.sql import DataFrame

from amberline.functions.dates import quarter_label
from amberline.functions.grading import AMBER, GREEN, RED, Scorecard
from amberline.functions.indicators import COMPONENTS
from amberline.functions.sql import alias_exprs, sums
from amberline.operators.indicators import kris_from_components
from amberline.operators.scoring import with_levels, with_score
from amberline.schemas import SLICE_KEYS

CUBE_DIMENSIONS = ("region", "team", "product")


def roll_up_by_quarter(components: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute KRIs and the risk score per calendar quarter and slice."""
    aggregated = (
        components.where("year_month IS NOT NULL")
        .groupBy(*alias_exprs(quarter=quarter_label("year_month")), *SLICE_KEYS)
        .agg(*alias_exprs(month_count="count(*)"), *sums(COMPONENTS))
    )
    return with_score(kris_from_components(aggregated), scorecard)


def build_drilldown(components: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute monthly KRIs and scores at the firm, region, location, team and product levels.

    `level` distinguishes a rolled-up column from one that is null in the source data.
    """
    grouping_sets = [
        ["year_month", *SLICE_KEYS[:depth]] for depth in range(len(SLICE_KEYS) + 1)
    ]
    level_names = (*reversed(SLICE_KEYS), "total")
    aggregated = (
        components.groupingSets(grouping_sets, "year_month", *SLICE_KEYS)
        .agg(
            *alias_exprs(level=f"array{level_names}[bit_count(grouping_id())]"),
            *sums(COMPONENTS),
        )
        .select("year_month", "level", *SLICE_KEYS, *COMPONENTS)
    )
    return with_score(kris_from_components(aggregated), scorecard)


def build_score_cube(components: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute the monthly score for every combination of region, team and product filters."""
    grouping_sets = [["year_month"]]
    for dimension in CUBE_DIMENSIONS:
        grouping_sets += [[*grouping_set, dimension] for grouping_set in grouping_sets]
    grouping_flags = {
        f"by_{dimension}": f"grouping({dimension}) = 0" for dimension in CUBE_DIMENSIONS
    }
    aggregated = (
        # Pre-aggregate across locations so that fewer rows are replicated for each grouping set.
        components.groupBy("year_month", *CUBE_DIMENSIONS)
        .agg(*alias_exprs(slice_count="count(*)"), *sums(COMPONENTS))
        .groupingSets(grouping_sets, "year_month", *CUBE_DIMENSIONS)
        .agg(*alias_exprs(**grouping_flags), *sums(["slice_count", *COMPONENTS]))
    )
    return with_levels(kris_from_components(aggregated), scorecard).select(
        "year_month",
        *grouping_flags,
        *CUBE_DIMENSIONS,
        "slice_count",
        *alias_exprs(risk_score=scorecard.score(), red_count=scorecard.count(RED)),
    )


def summarize_by_month(kris: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Return the traffic light counts and the mean and maximum slice score for each month."""
    return (
        with_levels(kris, scorecard)
        .groupBy("year_month")
        .agg(
            *alias_exprs(
                slice_count="count(*)",
                green_count=f"sum({scorecard.count(GREEN)})",
                amber_count=f"sum({scorecard.count(AMBER)})",
                red_count=f"sum({scorecard.count(RED)})",
                mean_score=f"avg({scorecard.score()})",
                max_score=f"max({scorecard.score()})",
            )
        )
    )
