"""Risk score attribution: the top KRI drivers, the riskiest slices and the events behind Red values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions import grading
from amberline.functions.dates import month_number, truncate_to_month
from amberline.functions.grading import RED, Scorecard
from amberline.functions.indicators import (
    EVENT_COMPONENTS,
    INDICATORS,
    VOLUME_COMPONENTS,
    rate,
)
from amberline.functions.sql import (
    sum_of,
    pushdown_barrier,
    literal,
    alias_exprs,
    explode_entries,
    over,
)
from amberline.operators.dimensions import ReportingMonths
from amberline.operators.indicators import (
    compute_event_contributions,
    kris_from_components,
)
from amberline.operators.scoring import with_levels
from amberline.schemas import GRAIN_KEYS, SLICE_KEYS
from amberline.session import materialize
from amberline.skew.bloom import BloomFilter
from amberline.skew.joins import skew_aware_join


def top_drivers(kris: DataFrame, scorecard: Scorecard, top_n: int = 3) -> DataFrame:
    """Return each score's `top_n` KRIs by contribution, with their share of all positive contributions."""
    positive_total = sum_of(
        f"greatest({scorecard.weighted_level(kri)}, 0)" for kri in scorecard.graded
    )
    top_entries = f"posexplode(slice({_sort_kris_by_contribution(scorecard)}, 1, {top_n})) AS (position, entry)"
    return (
        with_levels(kris, scorecard)
        .select("*", *alias_exprs(positive_total=positive_total))
        .select(*GRAIN_KEYS, "positive_total", F.expr(top_entries))
        .where("entry.negated < 0")
        .select(
            *GRAIN_KEYS,
            *alias_exprs(
                driver_rank="position + 1",
                kri_id="entry.kri_id",
                value="entry.value",
                traffic_light=grading.grade_to_traffic_light("entry.grade"),
                contribution=grading.score_contribution("-entry.negated"),
                score_share="-entry.negated / positive_total",
            ),
        )
    )


def riskiest_slices(
    kris: DataFrame, scorecard: Scorecard, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` highest-scoring slices per month and region, with their top KRI.

    Spark also applies the `row_number` filter before the shuffle, so no task processes a whole region.
    """
    rank_order = "risk_score DESC, booking_location NULLS LAST, team NULLS LAST, product NULLS LAST"
    return (
        with_levels(kris.where("year_month IS NOT NULL"), scorecard)
        .select(
            *GRAIN_KEYS,
            *alias_exprs(
                risk_score=scorecard.score(),
                top_kri_id=f"{_sort_kris_by_contribution(scorecard)}[0].kri_id",
            ),
        )
        .select(
            "*",
            *alias_exprs(
                slice_rank=f"row_number() {over(['year_month', 'region'], rank_order)}"
            ),
        )
        .where(f"slice_rank <= {top_n} AND risk_score > 0")
        .select(
            "year_month",
            "region",
            "slice_rank",
            *SLICE_KEYS[1:],
            "risk_score",
            "top_kri_id",
        )
    )


def fragile_lights(
    components: DataFrame, events: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Return Amber and Red rates whose grade would improve without their largest contributing event.

    Each event contributes 1, except that a substantiated complaint contributes its flag value, which may
    be larger.
    """
    largest_flags = (
        events.where("event_type = 'Complaint' AND is_substantiated > 1")
        .groupBy(*alias_exprs(year_month=truncate_to_month("event_date")), *SLICE_KEYS)
        .agg(*alias_exprs(largest_flag="max(is_substantiated)"))
    )
    rate_kris = [kri for kri in INDICATORS if kri.denominator in VOLUME_COMPONENTS]
    kri_entries = (
        {
            "kri_id": literal(kri.kri_id),
            "numerator": kri.numerator,
            "largest": (
                "coalesce(largest_flag, 1)"
                if kri.numerator == "substantiated_complaints"
                else "1"
            ),
            "denominator": kri.denominator,
            "scale": str(kri.scale),
            **scorecard.bounds(kri),
        }
        for kri in rate_kris
    )
    traffic_light_exprs = {
        name: grading.grade_to_traffic_light(
            grading.level(rate(numerator, "denominator", "scale"))
        )
        for name, numerator in {
            "traffic_light": "numerator",
            "light_without": "(numerator - largest)",
        }.items()
    }
    return (
        components.join(largest_flags, list(GRAIN_KEYS), "left")
        .select(*GRAIN_KEYS, explode_entries(kri_entries))
        .where("numerator > 0 AND greenmax IS NOT NULL")
        .select(
            *GRAIN_KEYS,
            "kri_id",
            "numerator",
            "denominator",
            *alias_exprs(**traffic_light_exprs),
        )
        .where("traffic_light != light_without")
    )


def find_red_kri_events(
    components: DataFrame,
    scorecard: Scorecard,
    events: DataFrame,
    months: ReportingMonths,
) -> DataFrame:
    """Return one row per Red KRI value and contributing event.

    Bitmasks encode which KRIs are Red in a month and which KRIs an event contributes to. Most events
    contribute to no Red value, and a Bloom filter of the Red values drops nearly all of those before the
    exact join.
    """
    kri_bits = {kri: 1 << position for position, kri in enumerate(INDICATORS)}
    red_mask = sum_of(
        f"if({kri.level_column} = {RED}, {bit}, 0)" for kri, bit in kri_bits.items()
    )
    contribution_mask = sum_of(
        f"if({kri.evidence} != 0, {bit}, 0)" for kri, bit in kri_bits.items()
    )
    estimated_rows = sum_of(
        f"abs({name})" for name in EVENT_COMPONENTS if name != "closure_days"
    )
    kris = kris_from_components(
        components.select("*", *alias_exprs(counted=estimated_rows))
    )
    red_slices = materialize(
        with_levels(kris, scorecard).select(
            *GRAIN_KEYS, "counted", *alias_exprs(red=red_mask)
        )
    )
    red_slices = red_slices.where("red != 0").select(
        "*", *alias_exprs(month=month_number("year_month"))
    )

    event_columns = ["event_id", "event_type", "event_date", "severity", "amount_chf"]
    contributions = compute_event_contributions(events, months).select(
        pushdown_barrier("month", *SLICE_KEYS, *event_columns, fed=contribution_mask)
    )
    exploded_kris = explode_entries(
        {"kri_id": literal(kri.kri_id), "bit": str(bit)}
        for kri, bit in kri_bits.items()
    )
    red_keys = (
        red_slices.select("*", exploded_kris)
        .where("(red & bit) != 0")
        .select("month", *SLICE_KEYS, "bit")
    )
    event_kris = (
        contributions.where("fed != 0")
        .select("*", exploded_kris)
        .where("(fed & bit) != 0")
        .drop("fed")
    )
    candidates = BloomFilter.of(red_keys, red_keys.count()).passed(event_kris)
    return (
        skew_aware_join(
            candidates,
            red_slices,
            ["month", *SLICE_KEYS],
            spread_by=["event_id"],
            weight="counted",
        )
        .where("(red & bit) != 0")
        .select(*GRAIN_KEYS, "kri_id", *event_columns)
    )


def _sort_kris_by_contribution(scorecard: Scorecard) -> str:
    """Build a SQL array of a row's KRIs, sorted by descending contribution and then kri_id.

    Ungraded KRIs sort last. `negated` is the negated weighted level, so one ascending sort gives this order.
    """
    entries = (
        f"struct(coalesce(-{scorecard.weighted_level(kri)}, {2**63 - 1}L) AS negated,"
        f" {literal(kri.kri_id)} AS kri_id, {kri.column} AS value, {kri.level_column} AS grade)"
        for kri in INDICATORS
    )
    return f"sort_array(array({', '.join(entries)}))"
