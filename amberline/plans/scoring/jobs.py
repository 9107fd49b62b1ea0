"""Jobs that grade KRI values and combine them into the 0-100 risk score."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import facts, indicators, integrity, scoring
from amberline.plans.book import RiskBook
from amberline.schemas import (
    AFFILIATE_KRIS,
    DEFAULT_CUTOFF,
    EVENTS,
    LONG_KRIS,
    THRESHOLD_HISTORY,
    THRESHOLDS,
    VOLUME,
)
from amberline.session import materialize
from amberline.sources.csv_files import QUARANTINE_COLUMNS, parse_csv, parsing, read_csv
from amberline.sources.csv_lines import inbox_lines, parse_lines
from amberline.sources.store import Store
from amberline.sources.tables import InvalidInput

KRI_FILE_LAYOUTS = {"wide": AFFILIATE_KRIS, "long": LONG_KRIS}


def kri_graded(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return every monthly KRI value with its thresholds, traffic light, points and weighted contribution."""
    book = RiskBook(spark, data_dir, cutoff)
    return scoring.grade_kris(indicators.to_long(book.kris), book.thresholds)


def risk_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute the weighted risk score per month and slice from the raw fact tables, and publish it."""
    book = RiskBook(spark, data_dir, cutoff)
    scores = scoring.compute_risk_scores(book.kris, book.scorecard)
    return Store(spark, output_dir).publish("risk_score", scores)


def period_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = date(2025, 4, 1),
    last_month: date = date(2025, 6, 1),
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish the KRIs and scores for a range of months, as a separate table for each period.

    `first_month` and `last_month` can be any date in the month. Reads only the period's volume and the
    events dated up to its end. Events from before the period are included because they may still be open.
    """
    start = first_month.replace(day=1)
    end = last_month.replace(day=monthrange(last_month.year, last_month.month)[1])
    book = RiskBook(spark, data_dir, cutoff)
    events = facts.clean_events(book.read_between(EVENTS, date.min, end), cutoff)
    volume = book.read_between(VOLUME, start, end)
    kris = indicators.kris_from_components(
        indicators.components(events, volume, book.months)
    )
    report = scoring.compute_risk_scores(kris, book.scorecard, kept=kris.columns)
    return Store(spark, output_dir).publish(
        f"period_report_{start:%Y-%m}_{end:%Y-%m}", report
    )


def score_threshold_history(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score each month using the thresholds and weights in effect at month end."""
    book = RiskBook(spark, data_dir, cutoff)
    return scoring.compute_point_in_time_scores(book.kris, book.read(THRESHOLD_HISTORY))


def score_precomputed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade and score the wide-format KRI values that affiliates submit instead of fact data.

    A month submitted more than once is scored over all its rows, without deduplication. The graded
    values are also published, in long format.
    """
    book = RiskBook(spark, data_dir)
    kris = indicators.to_long(book.read(AFFILIATE_KRIS))
    graded = scoring.grade_kris(kris, book.thresholds, keep_ungraded=True)
    with Store(spark, output_dir).publishing() as store:
        store.replace_all(
            {
                "affiliate_kris_graded": graded.where("traffic_light IS NOT NULL"),
                "score_precomputed": scoring.aggregate_graded_scores(graded).drop(
                    "ungraded_count", "amber_count"
                ),
            }
        )
    return store.read("score_precomputed")


def score_precomputed_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Score KRI values submitted as long-format CSV lines, quarantining malformed lines."""
    book = RiskBook(spark, data_dir)
    parsed = parse_lines(inbox_lines(spark, data_dir, csv_dir), "kri_long").stored()
    graded = scoring.grade_kris(parsed.records, book.thresholds, keep_ungraded=True)
    with Store(spark, output_dir).publishing() as store:
        store.replace_all(
            {
                "rejected_kri_long": parsed.rejected,
                "score_precomputed_long": scoring.aggregate_graded_scores(graded).drop(
                    "amber_count", "red_count"
                ),
            }
        )
    return store.read("score_precomputed_long")


def score_csv_files(
    spark: SparkSession,
    kri_files: str,
    layout: str,
    thresholds_file: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Grade and score a CSV file or directory of KRI values, in wide or long format, against a thresholds file.

    Fields are mapped to columns by position. Malformed KRI records are quarantined with their file and line.
    A malformed record or a null or duplicate `kri_id` in the thresholds file fails the run.
    """
    if layout not in KRI_FILE_LAYOUTS:
        raise InvalidInput(f"the layout is wide or long, not {layout}")
    thresholds = read_csv(spark, thresholds_file, THRESHOLDS.columns)
    integrity.validate_keys({THRESHOLDS.name: thresholds.select(THRESHOLDS.key)})
    with parsing(spark):
        records = materialize(
            parse_csv(spark, kri_files, KRI_FILE_LAYOUTS[layout].columns)
        )
    kris = records.where("malformed IS NULL").drop(*QUARANTINE_COLUMNS)
    graded = scoring.grade_kris(
        indicators.to_long(kris) if layout == "wide" else kris,
        thresholds,
        keep_ungraded=True,
    )
    with Store(spark, output_dir).publishing() as store:
        store.replace_all(
            {
                "malformed_kris": records.where("malformed IS NOT NULL").select(
                    *QUARANTINE_COLUMNS
                ),
                "graded_kris": graded.where("traffic_light IS NOT NULL"),
                "score_csv_files": scoring.aggregate_graded_scores(graded).drop(
                    "ungraded_count"
                ),
            }
        )
    return store.read("score_csv_files")


def kri_long_to_wide(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Pivot long-format KRI CSV lines to one row per month and slice, keeping the last line among duplicates."""
    parsed = parse_lines(inbox_lines(spark, data_dir, csv_dir), "kri_long")
    return indicators.to_wide(parsed.records, sent_order="line_id")
