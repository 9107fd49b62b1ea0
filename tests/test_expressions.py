import math
from datetime import date

import pytest

from amberline.functions.dates import month_end, month_number, month_start
from amberline.functions.sql import literal
from amberline.operators.scoring import read_scorecard
from amberline.schemas import THRESHOLDS
from tests.building import make_df, thresholds


def evaluate_expressions(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_sql_literals_round_trip(spark):
    texts = [
        "",
        "it's",
        "''",
        "\\",
        "\\'",
        "\\%_",
        "\\u0041",
        "${spark.master}",
        "a\nb",
        "\0",
        "\U0001f30b",
    ]
    values = [*texts, 0.1 + 0.2, 5e-324, -math.inf, date(1, 1, 1)]
    assert evaluate_expressions(spark, *map(literal, values)) == values


@pytest.mark.parametrize(
    "last_day", [date(1, 1, 31), date(1969, 12, 31), date(2024, 2, 29), date.max]
)
def test_month_number_converts_to_month_start_and_end(spark, last_day):
    month_expr = month_number(literal(last_day))
    assert evaluate_expressions(
        spark, month_start(month_expr), month_end(month_expr)
    ) == [last_day.replace(day=1), last_day]


def test_read_scorecard_rejects_duplicate_kri_thresholds(spark):
    with pytest.raises(ValueError, match="more than once"):
        read_scorecard(make_df(spark, THRESHOLDS, thresholds() + thresholds()[:1]))
