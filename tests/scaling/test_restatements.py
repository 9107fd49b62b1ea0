from amberline.operators.scoring import find_restatements
from tests.traffic import measure_shuffle_bytes


def test_unchanged_slices_are_not_shuffled(spark, as_if_large):
    def make_graded_df(step: int, value: float):
        key_exprs = (
            "DATE '2025-01-01' AS year_month",
            "'R' AS region",
            "'T' AS team",
            "'P' AS product",
        )
        grade_exprs = (
            "'KRI_01' AS kri_id",
            f"{value}D AS value",
            "'Red' AS traffic_light",
        )
        return spark.range(0, 30_000, step).selectExpr(
            "sha2(string(id), 512) AS booking_location", *key_exprs, *grade_exprs
        )

    shuffle_bytes, restatements = measure_shuffle_bytes(
        spark,
        lambda: find_restatements(
            make_graded_df(1, 3.0), make_graded_df(200, 4.0)
        ).collect(),
    )
    assert [(row.old_value, row.new_value) for row in restatements] == [(3, 4)] * 150
    assert 0 < shuffle_bytes < 30_000 * 128 / 4
