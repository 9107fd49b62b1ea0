"""Tests that approximate results stay within their stated error bounds."""

import pytest

from amberline.functions.indicators import INDICATORS
from amberline.plans.book import RiskBook
from amberline.plans.calibration.jobs import threshold_calibration_approx
from amberline.plans.quality.jobs import column_profile_approx


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_thresholds_are_within_rank_error_tolerance(spark, data_dir):
    kris = RiskBook(spark, data_dir).kris.collect()
    columns = {kri.kri_id: kri.column for kri in INDICATORS}
    estimates = threshold_calibration_approx(spark, data_dir).collect()
    assert len(estimates) == 13 * (len({row.product for row in kris}) + bool(kris))
    for row in estimates:
        values = [
            k[columns[row.kri_id]]
            for k in kris
            if row.scope == "all" or k.product == row.product
        ]
        assert row.value_count == len(values)
        for quantile, threshold in ((0.5, row.greenmax), (0.85, row.ambermax)):
            assert (
                sum(value < threshold for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= threshold for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_column_profile_has_exact_counts_and_approx_distinct_within_tolerance(
    spark, data_dir
):
    events_by_system = {}
    for row in RiskBook(spark, data_dir).raw_events.toArrow().to_pylist():
        events_by_system.setdefault(row["source_system"], []).append(row)
    profile = column_profile_approx(spark, data_dir).collect()
    assert len(profile) == 18 * len(events_by_system)
    for row in profile:
        values = [
            event[row.column_name] for event in events_by_system[row.source_system]
        ]
        distinct_count = len(set(values) - {None})
        assert row[2:5] == (len(values), values.count(None), values.count(""))
        assert row.approx_distinct == pytest.approx(distinct_count, rel=0.05)
