"""Steps for merging feed deliveries into stored tables, shared by batch and streaming jobs.

Each step processes only deliveries that are new to the store, so merges are idempotent and the
result does not depend on delivery order or batch boundaries.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import alias_exprs
from amberline.operators import facts, indicators, versions
from amberline.plans.book import RiskBook
from amberline.schemas import EVENTS, GRAIN_KEYS, VOLUME, TableSpec
from amberline.session import materialize, run_concurrently
from amberline.skew.joins import KeySet
from amberline.sources.store import Layout, Store
from amberline.sources.tables import TableReader

TOTALS_TABLE = "kri_totals"
MISSING_ID_TABLE = "deliveries_without_id"
MONTHLY_LAYOUT = Layout("year_month", GRAIN_KEYS)


def initialize_fact_tables(
    store: Store, reader: TableReader, *specs: TableSpec
) -> None:
    """Ensure the store has its own copy of each fact table, with a `delivery_id` column."""

    def initialize_table(spec: TableSpec) -> None:
        df = store.read(spec.name) if spec.name in store else reader.read(spec)
        if "delivery_id" not in df.columns:
            store.replace(
                spec.name, versions.with_null_delivery_id(df), Layout.of(spec)
            )

    run_concurrently(store.spark, *(partial(initialize_table, spec) for spec in specs))


def append_unseen(store: Store, name: str, deliveries: DataFrame) -> DataFrame:
    """Append one row for each `delivery_id` not already in the table, and return the appended rows."""
    new_deliveries = deliveries.distinct()
    if name in store:
        # IDs are mostly increasing, so this range filter lets Spark skip files from older batches.
        min_id, max_id = deliveries.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        existing_deliveries = store.read(name).where(
            F.col("delivery_id").between(min_id, max_id)
        )
        new_deliveries = new_deliveries.join(
            existing_deliveries.hint("merge"), "delivery_id", "anti"
        )
    return store.append(name, new_deliveries)


def merge_versions(store: Store, name: str, deliveries: DataFrame) -> DataFrame:
    """Upsert each event's latest version into a table, and return the changes from `get_newer_versions`."""
    stored_events = store.read(name) if name in store else deliveries.limit(0)
    changes = materialize(versions.get_newer_versions(stored_events, deliveries))
    store.upsert(name, changes.drop("replaced"), ["event_id"])
    return changes


def merge_events(store: Store, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into the stored events, quarantining rows with a null `event_id`."""
    changes, _ = run_concurrently(
        store.spark,
        partial(merge_versions, store, EVENTS.name, deliveries),
        partial(
            append_unseen, store, MISSING_ID_TABLE, deliveries.where("event_id IS NULL")
        ),
    )
    return changes


def apply_deltas_to_totals(
    store: Store, name: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus `deltas` (one row per group), for the affected groups only."""
    if name not in store:
        return deltas
    deltas = materialize(deltas)
    stored_totals = KeySet.of(deltas.select(*keys)).among(store.read(name))
    sum_exprs = {
        column: f"CAST(sum({column}) AS {sql_type})"
        for column, sql_type in deltas.dtypes
        if column not in keys
    }
    return (
        deltas.union(stored_totals.select(*deltas.columns))
        .groupBy(*keys)
        .agg(*alias_exprs(**sum_exprs))
    )


@dataclass(frozen=True)
class IncrementalReport:
    """A table derived row by row from the wide KRIs, maintained incrementally with copies of the fact tables.

    The KRI components are also stored. Because they are additive, an update subtracts the contributions
    of superseded versions and adds those of the new ones. The fact tables are not re-aggregated, and
    only the months and slices whose components change are recomputed.
    """

    book: RiskBook
    store: Store
    name: str
    derive: Callable[[DataFrame], DataFrame]

    def start(self) -> None:
        """Rebuild and publish the table unless it is up to date with the facts, calendar and thresholds."""
        with self.store.publishing() as store:
            initialize_fact_tables(store, self.book, EVENTS, VOLUME)
            if store.notes.get(self.name) != self._basis():
                events = store.read(EVENTS.name).select("*", *alias_exprs(sign="1"))
                totals = store.replace(
                    TOTALS_TABLE,
                    self._changes(events, store.read(VOLUME.name)),
                    MONTHLY_LAYOUT,
                )
                store.replace(self.name, self._derived(totals), MONTHLY_LAYOUT)
                store.notes[self.name] = self._basis()

    def apply(
        self, event_deliveries: DataFrame, volume_deliveries: DataFrame
    ) -> DataFrame:
        """Merge deliveries and return the recomputed rows. Must be called inside `store.publishing()`."""
        store = self.store
        event_changes, new_volume = run_concurrently(
            store.spark,
            partial(merge_events, store, event_deliveries),
            partial(append_unseen, store, VOLUME.name, volume_deliveries),
        )
        deltas = self._changes(versions.to_signed_deltas(event_changes), new_volume)
        totals = store.upsert(
            TOTALS_TABLE,
            apply_deltas_to_totals(store, TOTALS_TABLE, deltas, GRAIN_KEYS),
            GRAIN_KEYS,
        )
        recomputed_rows = store.upsert(
            self.name, self._derived(totals), GRAIN_KEYS, touched=totals
        )
        store.notes[self.name] = self._basis()
        return recomputed_rows

    def _changes(self, signed_events: DataFrame, volume: DataFrame) -> DataFrame:
        events = facts.clean_events(signed_events, self.book.cutoff)
        return indicators.compute_component_deltas(events, volume, self.book.months)

    def _derived(self, totals: DataFrame) -> DataFrame:
        totals_with_volume = totals.where("volume_rows > 0").drop("volume_rows")
        return self.derive(indicators.kris_from_components(totals_with_volume))

    def _basis(self) -> str:
        """Return a fingerprint of the table and its dependencies, used to detect external changes."""
        table_names = (EVENTS.name, VOLUME.name, TOTALS_TABLE, self.name)
        table_versions = [
            self.store.version(name) for name in table_names if name in self.store
        ]
        hash_input = repr(
            (table_versions, self.book.cutoff, self.book.months, self.book.scorecard)
        )
        return hashlib.sha256(hash_input.encode()).hexdigest()
