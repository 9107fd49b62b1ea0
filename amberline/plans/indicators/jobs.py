"""Jobs that compute the 13 monthly key risk indicators (KRIs) from the raw fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.folder import Folder
from amberline.functions.dates import truncate_to_month
from amberline.functions.indicators import INCIDENT_RATE
from amberline.operators import backlog, dimensions, facts, indicators, profiling
from amberline.plans.book import RiskBook
from amberline.schemas import CALENDAR, DEFAULT_CUTOFF, LOCATIONS, PRODUCTS, TEAMS
from amberline.sources.store import Store
from amberline.sources.tables import InvalidInput

# Maps each published view to the column summed for its reconciliation control total.
VIEW_CONTROL_COLUMNS = {
    "v_events_clean": "amount_chf",
    "v_monthly_volume": "transactions_count",
    "v_monthly_event_counts": "event_count",
    "v_open_snapshot": "open_count",
    "v_kri_monthly": INCIDENT_RATE.column,
}


def events_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish the events that have a location, a product and a date on or before the cutoff."""
    return Store(spark, output_dir).publish(
        "events_clean", RiskBook(spark, data_dir, cutoff).events
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transactions and clients per month and slice, for use as rate denominators."""
    return facts.aggregate_monthly_volume(RiskBook(spark, data_dir).volume)


def monthly_event_counts(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count clean events and sum their amounts and flags per month, slice and event type."""
    return facts.aggregate_monthly_events(RiskBook(spark, data_dir, cutoff).events)


def kri_components(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the additive components of the KRIs, for audits and rollups."""
    return RiskBook(spark, data_dir, cutoff).components


def kri_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish the 13 KRIs in wide format for every month and slice that has volume."""
    return Store(spark, output_dir).publish(
        "kri_monthly", RiskBook(spark, data_dir, cutoff).kris
    )


def kri_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish the monthly KRIs in long format, with one row per indicator."""
    kris = RiskBook(spark, data_dir, cutoff).kris
    return Store(spark, output_dir).publish("kri_long", indicators.to_long(kris))


def incident_rate_rolling(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, days: int = 30
) -> DataFrame:
    """Compute the daily rolling incident rate per location, for monitoring between monthly reports."""
    book = RiskBook(spark, data_dir, cutoff)
    return facts.compute_rolling_incident_rate(book.events, book.volume, cutoff, days)


def dimension_lookup(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Enrich clean events with calendar attributes and flag which dimension tables they match."""
    book = RiskBook(spark, data_dir, cutoff)
    lookups = (book.read(spec) for spec in (CALENDAR, LOCATIONS, TEAMS, PRODUCTS))
    return dimensions.with_dimensions(book.events, *lookups)


def calendar_extension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a calendar that covers every year in the fact tables, and return the added dates."""
    book = RiskBook(spark, data_dir)
    calendar = book.read(CALENDAR)
    missing_days = dimensions.find_missing_calendar_days(
        calendar, book.raw_events, book.volume
    )
    extended_calendar = Store(spark, output_dir).publish(
        CALENDAR.name, calendar.unionByName(missing_days)
    )
    return extended_calendar.join(calendar, "date", "anti")


def sql_views(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    database: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish five views for SQL clients, and return each view's row count and control total per month.

    By default these are session-scoped temporary views, recomputed on every read. With a `database`,
    they are persistent catalog views over results published in `output_dir`, which other applications
    can query. This requires a persistent catalog, such as a Hive metastore.
    """
    if bool(database) != bool(output_dir):
        raise InvalidInput("lasting views need both a database and an output folder")
    if database and not _is_persistent_database(spark, database):
        raise InvalidInput(
            "lasting views need a metastore; set spark.sql.catalogImplementation=hive"
        )
    book = RiskBook(spark, data_dir, cutoff)
    views = {
        "v_events_clean": book.events,
        "v_monthly_volume": facts.aggregate_monthly_volume(book.volume),
        "v_monthly_event_counts": facts.aggregate_monthly_events(book.events),
        "v_open_snapshot": backlog.open_snapshot(book.events, book.months),
        "v_kri_monthly": book.kris,
    }
    if database:
        _create_catalog_views(Store(spark, output_dir), database, views)
    else:
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    control_inputs = {}
    for name, control_column in VIEW_CONTROL_COLUMNS.items():
        month_expr = (
            "year_month"
            if "year_month" in views[name].columns
            else truncate_to_month("event_date")
        )
        query = (
            f"SELECT {month_expr} AS year_month, {control_column} FROM IDENTIFIER(?)"
        )
        control_inputs[name] = (
            spark.sql(query, [f"{database}.{name}" if database else name]),
            control_column,
        )
    totals = profiling.compute_control_totals(control_inputs, by=("year_month",))
    return totals.withColumnRenamed("table_name", "view_name")


def _is_persistent_database(spark: SparkSession, database: str) -> bool:
    """Return whether the database is in a catalog other than Spark's built-in in-memory catalog."""
    catalog = (
        database.partition(".")[0]
        if "." in database
        else spark.catalog.currentCatalog()
    )
    is_built_in = spark.conf.get(f"spark.sql.catalog.{catalog}", "builtin") == "builtin"
    return (
        not is_built_in
        or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )


def _create_catalog_views(
    store: Store, database: str, views: dict[str, DataFrame]
) -> None:
    with store.publishing():
        store.replace_all(views)
    for name in views:
        escaped_uri = Folder(store.spark, store.paths(name)[0]).uri.replace("`", "``")
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{escaped_uri}`"
        )
