"""Jobs that load CSV files into typed tables and export results as CSV files.

Line-based jobs read the `inbox_lines` table, or the files in `csv_dir`
if it is provided.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from amberline.folder import Folder
from amberline.operators import (
    admission,
    facts,
    indicators,
    integrity,
    profiling,
    quality,
    versions,
)
from amberline.operators.exceptions import find_exceptions
from amberline.plans.book import RiskBook
from amberline.schemas import DEFAULT_CUTOFF, EVENTS, STAR_SCHEMA, VOLUME, TableSpec
from amberline.session import materialize, scratch_path, run_concurrently
from amberline.skew.joins import skew_aware_join
from amberline.sources.csv_files import read_csv, write_csv
from amberline.sources.csv_lines import LAYOUTS, inbox_lines, parse_lines
from amberline.sources.store import Layout, Store
from amberline.sources.tables import InvalidInput, TableReader

FACT_LAYOUTS = ("events", "volume")


def load_star_schema(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the seven star schema tables from CSV files, and return a profile of every loaded column.

    Each table is read from a file or directory named <name>.csv. Fact tables are partitioned by `year_month`
    so that date range reads can be pruned. A malformed record or a null or duplicate key fails the load and
    leaves the existing tables unchanged. The output directory can be used as any other job's `data_dir`.
    """
    with Store(spark, output_dir).publishing() as store:
        run_concurrently(
            spark, *(partial(_load_table, store, spec, csv_dir) for spec in STAR_SCHEMA)
        )
        loaded_tables = {
            spec.name: store.read(spec.name).select(*spec.columns)
            for spec in STAR_SCHEMA
        }
        keyed_specs = (spec for spec in STAR_SCHEMA if spec.key)
        integrity.validate_keys(
            {
                spec.name: loaded_tables[spec.name].select(spec.key)
                for spec in keyed_specs
            }
        )
    return profiling.compute_exact_profile(loaded_tables)


def csv_load_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse event lines into a typed table, and quarantine malformed ones with their file and line number."""
    return _load_layout(
        Store(spark, output_dir), inbox_lines(spark, data_dir, csv_dir), "events"
    )


def csv_load_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse volume lines into a typed table, and quarantine malformed ones with their file and line number."""
    return _load_layout(
        Store(spark, output_dir), inbox_lines(spark, data_dir, csv_dir), "volume"
    )


def csv_load_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Append files to stored copies of the fact tables, rejecting any with a malformed record or duplicate ID.

    Returns the validation result for every file. Results are published together with the data, and
    later runs skip files marked as loaded, so no file is loaded twice.
    """
    reader = TableReader(spark, data_dir)
    store = Store(spark, output_dir)
    lines = inbox_lines(spark, data_dir, csv_dir).where(f"layout IN {FACT_LAYOUTS}")
    if "load_verdicts" in store:
        loaded_files = (
            store.read("load_verdicts").where("loaded").select(*admission.FILE_KEYS)
        )
        lines = skew_aware_join(
            lines, loaded_files, admission.FILE_KEYS, ["line_id"], "anti"
        )

    def initialize_and_parse(layout: str) -> DataFrame:
        if (spec := LAYOUTS[layout]).name not in store:
            store.replace(spec.name, reader.read(spec), Layout.of(spec))
        return materialize(parse_lines(lines, layout).lines.drop("line_text"))

    with store.publishing():
        events, volume = run_concurrently(
            spark, *(partial(initialize_and_parse, layout) for layout in FACT_LAYOUTS)
        )
        files = lines.select(*admission.FILE_KEYS)
        validation_results = admission.validate_files(
            files, events, volume, store.read(EVENTS.name)
        )
        validation_results = store.upsert(
            "load_verdicts", validation_results, admission.FILE_KEYS
        )
        valid_files = validation_results.where("loaded").select(*admission.FILE_KEYS)
        for spec, parsed in ((EVENTS, events), (VOLUME, volume)):
            _append_facts(
                store,
                spec,
                skew_aware_join(
                    parsed, valid_files, admission.FILE_KEYS, ["line_id"], "semi"
                ),
            )
    return store.read("load_verdicts")


def csv_folder_to_kri(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build typed fact tables and monthly KRIs from raw CSV lines, keeping the last line per event ID."""
    lines = inbox_lines(spark, data_dir, csv_dir)
    event_lines, volume_lines = run_concurrently(
        spark, *(parse_lines(lines, layout).stored for layout in FACT_LAYOUTS)
    )
    with Store(spark, output_dir).publishing() as store:
        raw_events, volume, _ = store.replace_all(
            {
                EVENTS.name: versions.deduplicate_events(
                    event_lines.records, "line_id DESC"
                ),
                VOLUME.name: volume_lines.records,
                "rejected_lines": event_lines.rejected.union(volume_lines.rejected),
            }
        )
        months = RiskBook(spark, data_dir).months
        components = indicators.components(
            facts.clean_events(raw_events, cutoff), volume, months
        )
        return store.replace("kri_monthly", indicators.kris_from_components(components))


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Export six results as CSV, and return per-column totals computed from the written files.

    Each result is written to a plain directory, <output_dir>/<name>, that any CSV tool can read. Existing files are
    never deleted, so an output directory that already contains an export is rejected. Use a new one for each export.
    """
    book = RiskBook(spark, data_dir, cutoff)
    kris = materialize(book.kris)
    exports = {
        "events_clean": book.events,
        "kri_monthly": kris,
        "kri_long": indicators.to_long(kris),
        "exceptions": find_exceptions(book.events, cutoff),
        "dq_summary": quality.summary(book.raw_events, cutoff),
        "dq_issues_long": quality.find_quality_issues(book.raw_events, cutoff),
    }
    folder = Folder(spark, output_dir or scratch_path(spark))
    if existing_exports := exports.keys() & folder.names():
        raise InvalidInput(
            f"{output_dir} already holds {min(existing_exports)}; export to a new folder"
        )

    def export_and_profile(name: str) -> DataFrame:
        write_csv(exports[name], (folder / name).path)
        column_types = dict(exports[name].dtypes)
        return read_csv(
            spark,
            (folder / name).path,
            column_types,
            into=partial(_materialize_column_totals, name),
        )

    totals = run_concurrently(
        spark, *(partial(export_and_profile, name) for name in exports)
    )
    return reduce(DataFrame.union, totals).withColumnRenamed(
        "table_name", "export_name"
    )


def _materialize_column_totals(name: str, rows: DataFrame) -> DataFrame:
    return materialize(profiling.compute_column_totals({name: rows}))


def _load_table(store: Store, spec: TableSpec, csv_dir: str) -> None:
    write_table = partial(store.replace, spec.name, layout=Layout.of(spec))
    read_csv(store.spark, f"{csv_dir}/{spec.name}.csv", spec.columns, into=write_table)


def _load_layout(store: Store, lines: DataFrame, layout: str) -> DataFrame:
    parsed = parse_lines(lines, layout).stored()
    with store.publishing():
        tables = {
            f"accepted_{layout}": parsed.records,
            f"rejected_{layout}": parsed.rejected,
        }
        accepted_records, _ = store.replace_all(tables)
    return accepted_records


def _append_facts(store: Store, spec: TableSpec, rows: DataFrame) -> None:
    """Append to a stored fact table, with a null `delivery_id` if a refresh has added that column."""
    has_delivery_id = "delivery_id" in store.read(spec.name).columns
    store.append(
        spec.name, versions.with_null_delivery_id(rows) if has_delivery_id else rows
    )
