"""Data quality checks: primary keys, referential integrity, and completeness of volume and submissions."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.dates import month_number, truncate_to_month, month_start
from amberline.functions.events import HIGH_SEVERITY
from amberline.functions.indicators import INDICATORS, VOLUME_COMPONENTS
from amberline.functions.sql import (
    all_not_null,
    count_true,
    literal,
    alias_exprs,
    over,
    sums,
)
from amberline.operators.dimensions import ReportingMonths
from amberline.schemas import DEFAULT_CUTOFF, EVENTS, GRAIN_KEYS, SLICE_KEYS, VOLUME
from amberline.sources.tables import InvalidInput


def find_key_violations(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find null and duplicate keys, given a mapping of table name to a single-column DataFrame of its keys."""
    labelled_keys = (
        key_df.select(
            *alias_exprs(
                table_name=literal(table), key_value=f"string({key_df.columns[0]})"
            )
        )
        for table, key_df in keys_by_table.items()
    )
    return (
        reduce(DataFrame.union, labelled_keys)
        .groupBy("table_name", "key_value")
        .agg(*alias_exprs(row_count="count(*)"))
        .where("key_value IS NULL OR row_count > 1")
    )


def validate_keys(keys_by_table: Mapping[str, DataFrame]) -> None:
    """Raise `InvalidInput` if any table has a null or duplicate key."""
    if violation := find_key_violations(keys_by_table).first():
        reason = (
            "a null key"
            if violation.key_value is None
            else f"key {violation.key_value!r} twice"
        )
        raise InvalidInput(f"{violation.table_name} has {reason}")


def find_dimension_violations(
    raw: DataFrame,
    volume: DataFrame,
    calendar: DataFrame,
    locations: DataFrame,
    teams: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Find fact values missing from their dimension, and regions that do not match the location dimension.

    Each check reads only the columns it needs and aggregates to value counts before joining the dimension.
    """
    count_values = partial(_value_counts, raw, volume)

    def format_violations(df: DataFrame, check_expr: str, key: str) -> DataFrame:
        return df.select(
            "table_name",
            *alias_exprs(check_name=check_expr, bad_value=f"string({key})"),
            "row_count",
        )

    violations = [
        format_violations(
            count_values(key).join(dimension, key, "anti"), f"'unknown_{key}'", key
        )
        for key, dimension in {
            "team": teams,
            "product": products,
            "date": calendar,
        }.items()
    ]
    location_lookup = locations.select(
        "booking_location", *alias_exprs(listed="true", listed_region="region")
    )
    location_counts = count_values("booking_location", "region").join(
        location_lookup, "booking_location", "left"
    )
    location_check_expr = """CASE
        WHEN listed IS NULL THEN 'unknown_location' WHEN region != listed_region THEN 'wrong_region'
    END"""
    violations.append(
        format_violations(location_counts, location_check_expr, "booking_location")
        .where("check_name IS NOT NULL")
        .groupBy("table_name", "check_name", "bad_value")
        .agg(*sums(["row_count"]))
    )
    return reduce(DataFrame.union, violations)


def suggest_spelling_corrections(
    raw: DataFrame, volume: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find unknown fact values that match exactly one dimension key after trimming, ignoring case and Unicode form.

    `dimensions` maps each key column to its dimension table.
    """

    def find_corrections(key: str, dimension: DataFrame) -> DataFrame:
        normalized_key = alias_exprs(spelling=f"collate(trim({key}), 'UNICODE_CI')")
        unambiguous_keys = (
            dimension.groupBy(*normalized_key)
            .agg(*alias_exprs(listed_value=f"min({key})", candidates="count(*)"))
            .where("candidates = 1")
        )
        return (
            _value_counts(raw, volume, key)
            .select("*", *normalized_key)
            .join(unambiguous_keys, "spelling")
            .where(f"{key} != listed_value")
            .select(
                "table_name",
                *alias_exprs(column_name=literal(key), bad_value=key),
                "listed_value",
                "row_count",
            )
        )

    return reduce(
        DataFrame.union,
        (find_corrections(key, dimension) for key, dimension in dimensions.items()),
    )


def events_without_volume(events: DataFrame, volume: DataFrame) -> DataFrame:
    """Find months and slices that have events but no usable volume, so their rates are missing or 0."""
    event_measures = events.select(
        *alias_exprs(year_month=truncate_to_month("event_date")),
        *SLICE_KEYS,
        *alias_exprs(event_count="1", high_severity_count=f"if({HIGH_SEVERITY}, 1, 0)"),
    )
    volume_measures = volume.select(
        *alias_exprs(year_month=truncate_to_month("date"), volume_rows="1"),
        *SLICE_KEYS,
        *VOLUME_COMPONENTS,
    )
    reason_expr = f"""CASE
        WHEN NOT {all_not_null(SLICE_KEYS)} THEN 'null_key'
        WHEN volume_rows IS NULL THEN 'no_volume'
        WHEN (transactions_count > 0 AND clients_count > 0) IS NOT TRUE THEN 'no_denominator'
    END"""
    return (
        event_measures.unionByName(volume_measures, allowMissingColumns=True)
        .groupBy(*GRAIN_KEYS)
        .agg(
            *sums(
                [
                    "event_count",
                    "high_severity_count",
                    "volume_rows",
                    *VOLUME_COMPONENTS,
                ]
            )
        )
        .select(
            *GRAIN_KEYS,
            *alias_exprs(reason=reason_expr),
            "event_count",
            "high_severity_count",
        )
        .where("event_count > 0 AND reason IS NOT NULL")
    )


def volume_completeness(volume: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count missing working days, duplicate rows and rows with invalid counts per month and slice.

    A slice is expected to report on every Monday to Friday in the calendar between its first and last date.
    Each month's days are stored as a bitmask, so gaps are found without generating a row per expected day.
    """
    day_bit = "shiftleft(1L, day(date))"
    is_valid = "transactions_count >= 0 AND clients_count >= 0"
    working_day_masks = (
        calendar.where("weekday(date) < 5")
        .groupBy(*alias_exprs(month=month_number("date")))
        .agg(*alias_exprs(working_days=f"bit_or({day_bit})"))
    )
    agg_exprs = {
        "row_count": "sum(copies)",
        "repeated_rows": "sum(copies - 1)",
        "unusable_rows": f"sum(if({is_valid}, 0, copies))",
        "days": f"bit_or({day_bit})",
    }
    monthly_stats = (
        volume.where("date IS NOT NULL")
        .groupBy(*VOLUME.columns)
        .agg(*alias_exprs(copies="count(*)"))
        .groupBy(*SLICE_KEYS, *alias_exprs(reported_in=month_number("date")))
        .agg(*alias_exprs(earliest="min(date)", latest="max(date)", **agg_exprs))
    )
    gap_filled_months = ReportingMonths.of(calendar).starting_with(
        "reported_in", "silent_until"
    )
    slice_window = over(SLICE_KEYS, "reported_in")
    start_mask = f"if(lag(reported_in) {slice_window} IS NULL, shiftleft(-1L, day(earliest)), -1L)"
    end_mask = f"if(lead(reported_in) {slice_window} IS NULL, ~shiftleft(-2L, day(latest)), -1L)"
    return (
        monthly_stats.select(
            "*",
            *alias_exprs(
                active_days=f"{start_mask} & {end_mask}",
                silent_until=f"coalesce(lead(reported_in) {slice_window} - 1, reported_in)",
            ),
        )
        .select("*", *alias_exprs(month=f"explode({gap_filled_months})"))
        .select(
            "month",
            *SLICE_KEYS,
            *alias_exprs(active_days="if(month = reported_in, active_days, -1L)"),
            *alias_exprs(
                **{name: f"if(month = reported_in, {name}, 0)" for name in agg_exprs}
            ),
        )
        # Safe to broadcast: only twelve rows per year.
        .join(F.broadcast(working_day_masks), "month", "left")
        .select(
            *alias_exprs(year_month=month_start("month")),
            *SLICE_KEYS,
            "row_count",
            *alias_exprs(
                reported_days="bigint(bit_count(days))",
                missing_days="bigint(bit_count(coalesce(working_days, 0) & active_days & ~days))",
            ),
            "repeated_rows",
            "unusable_rows",
        )
        .where("row_count > 0 OR missing_days > 0")
    )


def find_submission_issues(
    submissions: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find months and slices whose wide-format KRI submissions are missing, duplicated or invalid.

    A slice with no null keys is expected to submit every month from its first submission through the last
    complete month as of the cutoff. Missing months have a `submission_count` of 0.
    """
    kri_columns = [kri.short_name for kri in INDICATORS]
    missing_count = count_true(
        f"{column} IS NULL OR isnan({column})" for column in kri_columns
    )
    negative_count = count_true(
        f"coalesce({column} < 0, false)" for column in kri_columns
    )
    agg_exprs = {
        "submission_count": "sum(copies)",
        "version_count": "count(*)",
        "missing_values": f"sum(copies * {missing_count})",
        "negative_values": f"sum(copies * {negative_count})",
    }
    invalid_submissions = (
        submissions.groupBy(
            *alias_exprs(year_month=truncate_to_month("year_month")),
            *SLICE_KEYS,
            *kri_columns,
        )
        .agg(*alias_exprs(copies="count(*)"))
        .groupBy(*GRAIN_KEYS)
        .agg(*alias_exprs(**agg_exprs))
        .where(
            "submission_count > 1 OR missing_values + negative_values > 0 OR year_month IS NULL"
        )
    )
    last_due_month = f"{month_number(literal(cutoff + timedelta(1)))} - 1"
    missing_submissions = (
        submissions.where(all_not_null(GRAIN_KEYS))
        .groupBy(*SLICE_KEYS)
        .agg(*alias_exprs(sent=f"collect_set({month_number('year_month')})"))
        .where(f"array_min(sent) <= {last_due_month}")
        .select(
            *SLICE_KEYS,
            *alias_exprs(
                month=f"explode(array_except(sequence(array_min(sent), {last_due_month}), sent))"
            ),
        )
        .select(
            *alias_exprs(year_month=month_start("month")),
            *SLICE_KEYS,
            *alias_exprs(**dict.fromkeys(agg_exprs, "0L")),
        )
    )
    return invalid_submissions.union(missing_submissions)


def _value_counts(
    raw: DataFrame, volume: DataFrame, key: str, *others: str
) -> DataFrame:
    """Count rows in each fact table grouped by `key` and `others`, excluding rows where `key` is null."""
    facts = raw.select(
        *alias_exprs(table_name=literal(EVENTS.name), date="event_date"), *SLICE_KEYS
    ).union(
        volume.select(
            *alias_exprs(table_name=literal(VOLUME.name)), "date", *SLICE_KEYS
        )
    )
    return (
        facts.dropna(subset=key)
        .groupBy("table_name", key, *others)
        .agg(*alias_exprs(row_count="count(*)"))
    )
