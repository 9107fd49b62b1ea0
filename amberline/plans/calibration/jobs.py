"""Jobs that propose new thresholds and weights and validate the current ones without modifying them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.models import weights
from amberline.operators import calibration, indicators, losses, scoring
from amberline.plans.book import RiskBook
from amberline.schemas import DEFAULT_CUTOFF, LOSSES
from amberline.sources.store import Store


def threshold_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Propose each KRI's median as its Green threshold and its 85th percentile as its Amber threshold.

    The proposal is published with the threshold table's schema, ready for approval.
    """
    book = RiskBook(spark, data_dir, cutoff)
    current_thresholds = book.thresholds
    calibrated = calibration.calibrate(book.kris).join(
        current_thresholds.select("kri_id", "weight"), "kri_id", "left"
    )
    with Store(spark, output_dir).publishing() as store:
        calibrated = store.replace("threshold_calibration", calibrated)
        store.replace(
            "proposed_kri_thresholds",
            calibration.build_proposed_thresholds(calibrated, current_thresholds),
        )
    return calibrated


def threshold_calibration_approx(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Approximate the calibrated thresholds in a single pass, firm-wide and per product."""
    return calibration.calibrate_approximately(RiskBook(spark, data_dir, cutoff).kris)


def threshold_drift(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure how far each quarter's percentiles have drifted from the current thresholds."""
    book = RiskBook(spark, data_dir, cutoff)
    return calibration.compute_threshold_drift(book.kris, book.thresholds)


def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    history_months: int = 12,
) -> DataFrame:
    """Backtest monthly recalibration, grading each month against thresholds from the preceding months."""
    return calibration.backtest(RiskBook(spark, data_dir, cutoff).kris, history_months)


def score_recalibrated(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Rescore each slice using the proposed thresholds."""
    book = RiskBook(spark, data_dir, cutoff)
    return calibration.rescore(book.kris, book.scorecard)


def weight_sensitivity(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the sensitivity of the scores to each KRI."""
    book = RiskBook(spark, data_dir, cutoff)
    return calibration.compute_weight_sensitivity(book.kris, book.scorecard)


def kri_correlation(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute rank correlations between KRIs to find those that double-count the same risk."""
    return calibration.compute_rank_correlations(RiskBook(spark, data_dir, cutoff).kris)


def weight_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_months: int = 3,
) -> DataFrame:
    """Propose the weights with which a slice's score best predicts its realised losses over the horizon.

    The proposal is also published with the threshold table's schema, ready for approval.
    """
    book = RiskBook(spark, data_dir, cutoff)
    proposed_weights = weights.propose_weights(
        _build_harm_outcomes(book, horizon_months),
        book.scorecard,
        cutoff,
        horizon_months,
    )
    with Store(spark, output_dir).publishing() as store:
        store.replace_all(
            {
                "weight_calibration": proposed_weights,
                "reweighted_kri_thresholds": calibration.apply_proposed_weights(
                    proposed_weights, book.thresholds
                ),
            }
        )
    return store.read("weight_calibration")


def light_loss_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_months: int = 3,
) -> DataFrame:
    """Backtest whether each KRI's Amber and Red grades preceded higher realised losses than its Green grades."""
    book = RiskBook(spark, data_dir, cutoff)
    long_kris = indicators.to_long(
        indicators.kris_from_components(_build_harm_outcomes(book, horizon_months))
    )
    return losses.compute_loss_by_grade(scoring.grade_kris(long_kris, book.thresholds))


def _build_harm_outcomes(book: RiskBook, horizon_months: int) -> DataFrame:
    return losses.with_future_losses(
        book.components, book.events, book.read(LOSSES), book.cutoff, horizon_months
    )
