"""Data quality checks on raw events and the impact of their failures on risk scores."""

from collections.abc import Mapping
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amberline.functions.dates import truncate_to_month
from amberline.functions.events import LIFECYCLE_CHECKS, is_clean, quality_rules
from amberline.functions.grading import Scorecard
from amberline.functions.sql import (
    any_of,
    pushdown_barrier,
    count_true,
    literal,
    alias_exprs,
    explode_entries,
)
from amberline.operators.dimensions import ReportingMonths
from amberline.operators.indicators import components
from amberline.schemas import DEFAULT_CUTOFF, EVENTS, GRAIN_KEYS
from amberline.session import materialize
from amberline.skew.joins import skew_aware_join


def failure_counts(cutoff: date = DEFAULT_CUTOFF) -> list[Column]:
    """Return one aggregate expression per rule, counting the rows that fail it."""
    return alias_exprs(
        **{rule.column: f"count_if({rule.fails})" for rule in quality_rules(cutoff)}
    )


def summary(raw_events: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Count failing events per rule in a single scan, in descending order and including zero counts."""
    counts = (
        {"issue": literal(rule.label), "cnt": rule.column}
        for rule in quality_rules(cutoff)
    )
    return sort_by_count_desc(
        raw_events.agg(*failure_counts(cutoff)).select(explode_entries(counts))
    )


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort `summary` rows by descending count, then by issue."""
    return counts.orderBy(F.desc("cnt"), "issue")


def find_quality_issues(
    raw_events: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row per event and failed rule, with the rule's label in `issue`."""
    return _explode_issues(
        raw_events, {rule.label: rule.fails for rule in quality_rules(cutoff)}
    )


def find_lifecycle_issues(raw_events: DataFrame) -> DataFrame:
    """Return one row per event and inconsistency between its dates and status."""
    return _explode_issues(raw_events, LIFECYCLE_CHECKS).select(
        "event_id", "issue", "event_type", "event_date", "close_date", "status"
    )


def reconcile_raw_and_clean(
    raw_events: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row of counts reconciling the cleaning filter with the quality rules.

    The two only partly overlap: a clean event can fail a rule, and a rejected event can pass them all.
    """
    flagged = raw_events.select(
        *alias_exprs(
            kept=f"coalesce({is_clean(cutoff)}, false)", failing=_fails_any_rule(cutoff)
        )
    )
    return flagged.agg(
        *alias_exprs(
            raw_count="count(*)",
            clean_count="count_if(kept)",
            rejected_count="count_if(NOT kept)",
            clean_with_issue="count_if(kept AND failing)",
            rejected_without_issue="count_if(NOT kept AND NOT failing)",
        )
    )


def count_failures_by_source(
    raw_events: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return per-rule failure counts and the overall failure rate by month and source system."""
    return (
        raw_events.groupBy(
            *alias_exprs(year_month=truncate_to_month("event_date")), "source_system"
        )
        .agg(
            *alias_exprs(event_count="count(*)"),
            *failure_counts(cutoff),
            *alias_exprs(failing_events=f"count_if({_fails_any_rule(cutoff)})"),
        )
        .select("*", *alias_exprs(failing_share="failing_events / event_count"))
    )


def find_duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Find events that match another on every column except `event_id` and `source_system`.

    A content hash narrows the search to a few candidates while shuffling only eight bytes per event.
    Candidates are then compared in full, so hash collisions cannot cause false positives.
    """
    content_columns = [
        name for name in EVENTS.columns if name not in ("event_id", "source_system")
    ]
    hashed = raw_events.withColumn("content_hash", F.xxhash64(*content_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("content_hash").count().where("count > 1").drop("count")
    )
    candidates = materialize(
        skew_aware_join(
            hashed, duplicate_hashes, ["content_hash"], ["event_id"], "semi"
        )
    )
    duplicate_groups = materialize(
        candidates.groupBy(*content_columns)
        .agg(
            *alias_exprs(
                first_event_id="min(event_id)",
                copy_count="count(*)",
                system_count="count(DISTINCT source_system)",
            )
        )
        .where("copy_count > 1")
    )
    return skew_aware_join(
        candidates, duplicate_groups, content_columns, spread_by=["event_id"]
    ).select("event_id", "first_event_id", "copy_count", "system_count")


def compute_score_impact(
    events: DataFrame,
    volume: DataFrame,
    months: ReportingMonths,
    scorecard: Scorecard,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the scores where excluding clean events that fail a rule changes a traffic light.

    The baseline and strict components are computed in the same pass over the facts.
    """
    value_exprs, level_exprs = {}, {}
    for prefix, kri in product(("", "strict_"), scorecard.graded):
        value_exprs[prefix + kri.column] = kri.formula(prefix)
        level_exprs[prefix + kri.level_column] = scorecard.level(
            kri, prefix + kri.column
        )
    changed_count = count_true(
        f"{kri.level_column} != strict_{kri.level_column}" for kri in scorecard.graded
    )
    return (
        components(events, volume, months, strict=f"NOT {_fails_any_rule(cutoff)}")
        .select(*GRAIN_KEYS, *alias_exprs(**value_exprs))
        .select(pushdown_barrier(*GRAIN_KEYS, **level_exprs))
        .select(
            *GRAIN_KEYS,
            *alias_exprs(
                risk_score=scorecard.score(),
                strict_score=scorecard.score("strict_"),
                lights_changed=changed_count,
            ),
        )
        .where("lights_changed > 0")
    )


def _fails_any_rule(cutoff: date) -> str:
    return f"coalesce({any_of(rule.fails for rule in quality_rules(cutoff))}, false)"


def _explode_issues(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    labels = (
        {"issue": f"if({condition}, {literal(label)}, NULL)"}
        for label, condition in conditions.items()
    )
    return (
        df.where(any_of(conditions.values()))
        .select("*", explode_entries(labels))
        .where("issue IS NOT NULL")
    )
