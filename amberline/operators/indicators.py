"""KRI computation from clean events and daily volume, and conversion between wide and long formats."""

from pyspark.sql import DataFrame

from amberline.functions.dates import (
    month_end,
    month_number,
    truncate_to_month,
    month_start,
)
from amberline.functions.indicators import (
    COMPONENTS,
    EVENT_COMPONENTS,
    INDICATORS,
    IS_KNOWN_KRI,
    KRI_COLUMNS,
    VOLUME_COMPONENTS,
)
from amberline.functions.sql import all_not_null, any_of, alias_exprs, sums
from amberline.operators.backlog import with_lifetime
from amberline.operators.dimensions import ReportingMonths
from amberline.schemas import SLICE_KEYS


def compute_event_contributions(
    events: DataFrame, months: ReportingMonths
) -> DataFrame:
    """Compute each event's contribution to every component, for each `month` (a month number) it affects.

    An event affects its start month and every reporting month in which it was open at month end. Events
    with a null slice key cannot join to volume and are dropped.
    """
    event_months = months.starting_with("begun_in", "open_until")
    return (
        with_lifetime(events.where(all_not_null(SLICE_KEYS)), months)
        .select("*", *alias_exprs(month=f"explode({event_months})"))
        .select(
            "*",
            *alias_exprs(
                begun="month = begun_in",
                still_open=f"month <= open_until AND {months.include('month')}",
                month_end=month_end("month"),
            ),
        )
        .select("month", *events.columns, *alias_exprs(**EVENT_COMPONENTS))
    )


def components(
    events: DataFrame, volume: DataFrame, months: ReportingMonths, **subsets: str
) -> DataFrame:
    """Compute the numerators and denominators of all KRIs for each month and slice that has volume.

    Each fact table is scanned once and partially aggregated before its shuffle. Both aggregates are
    unique on the join key and co-partitioned, so the join has no hot key and needs no extra shuffle.

    Each keyword argument is a named predicate on events. The event components are also computed for just
    the matching events, in columns named `<keyword>_<component>`.
    """
    agg_exprs = {name: f"sum({name})" for name in EVENT_COMPONENTS}
    for subset, condition in subsets.items():
        agg_exprs |= {
            f"{subset}_{name}": f"sum(if({condition}, {name}, 0))"
            for name in EVENT_COMPONENTS
        }
    event_totals = (
        compute_event_contributions(events, months)
        .groupBy("month", *SLICE_KEYS)
        .agg(*alias_exprs(**agg_exprs))
    )
    return _with_volume(volume, event_totals, list(agg_exprs), "left")


def compute_component_deltas(
    events: DataFrame, volume: DataFrame, months: ReportingMonths
) -> DataFrame:
    """Compute monthly component deltas from volume rows and from events with a `sign` of 1 or -1.

    Unlike `components`, this keeps months without volume, since it may arrive late, and counts
    `volume_rows` to identify them. Months with no net change are dropped.
    """
    signed_sums = {name: f"sum(bigint(sign) * {name})" for name in EVENT_COMPONENTS}
    event_totals = (
        compute_event_contributions(events, months)
        .groupBy("month", *SLICE_KEYS)
        .agg(*alias_exprs(**signed_sums))
    )
    count_columns = ["volume_rows", *EVENT_COMPONENTS]
    return _with_volume(volume, event_totals, count_columns, "full").where(
        any_of(f"{name} != 0" for name in count_columns)
    )


def kris_from_components(totals: DataFrame) -> DataFrame:
    """Replace the component columns with the 13 KRIs, keeping all other columns."""
    passthrough_columns = [
        column for column in totals.columns if column not in COMPONENTS
    ]
    return totals.select(
        *passthrough_columns,
        *alias_exprs(**{kri.column: kri.formula() for kri in INDICATORS}),
    )


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the 13 KRI columns, with either full or short names, into `kri_id` and `value` rows."""
    input_columns = set(wide_df.columns)
    has_full_names = input_columns.issuperset(KRI_COLUMNS)
    column_to_kri_id = {
        kri.column if has_full_names else kri.short_name: kri.kri_id
        for kri in INDICATORS
    }
    id_columns = [
        column for column in wide_df.columns if column not in column_to_kri_id
    ]
    return wide_df.withColumnsRenamed(column_to_kri_id).unpivot(
        id_columns, list(column_to_kri_id.values()), "kri_id", "value"
    )


def to_wide(long_df: DataFrame, sent_order: str) -> DataFrame:
    """Pivot to one row per month and slice with each KRI's latest value by `sent_order`, or null if missing."""
    latest_value_exprs = {
        kri.short_name: f"max_by(value, if(kri_id = '{kri.kri_id}', {sent_order}, NULL))"
        for kri in INDICATORS
    }
    return (
        long_df.where(IS_KNOWN_KRI)
        .groupBy(*alias_exprs(year_month=truncate_to_month("year_month")), *SLICE_KEYS)
        .agg(*alias_exprs(**latest_value_exprs))
    )


def _with_volume(
    volume: DataFrame, event_totals: DataFrame, count_columns: list[str], how: str
) -> DataFrame:
    """Join monthly volume to the event totals, filling nulls in `count_columns` with 0."""
    return (
        volume.groupBy(*alias_exprs(month=month_number("date")), *SLICE_KEYS)
        .agg(*sums(VOLUME_COMPONENTS), *alias_exprs(volume_rows="count(*)"))
        .join(event_totals, ["month", *SLICE_KEYS], how)
        .select(
            *alias_exprs(year_month=month_start("month")),
            *SLICE_KEYS,
            *VOLUME_COMPONENTS,
            *alias_exprs(**{name: f"coalesce({name}, 0L)" for name in count_columns}),
        )
    )
