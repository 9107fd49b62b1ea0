"""Forecasts of monthly event counts per location and type."""

from datetime import date

from pyspark.sql import DataFrame

from amberline.functions.dates import month_number, month_start
from amberline.functions.sql import literal, alias_exprs, explode_entries, over

DEFAULT_FIRST_MONTH = date(2025, 10, 1)
# Monthly decay factors for exponential smoothing. A location's overall level shifts quickly and has
# plenty of data; its event type mix is stable but sparsely observed, so it decays more slowly.
LEVEL_DECAY, MIX_DECAY = 0.6, 0.9


def forecast_event_counts(
    events: DataFrame, first_month: date = DEFAULT_FIRST_MONTH, horizon_months: int = 3
) -> DataFrame:
    """Return forecast and actual counts for `horizon_months` months starting at `first_month`.

    Forecasts use only events before `first_month`. A series' mean is its location's exponentially
    smoothed level times the type's smoothed share. The forecast is the median of a Poisson distribution
    with that mean, which minimises absolute error.
    """
    origin = month_number(literal(first_month))
    location_window = over(["booking_location"])

    def decayed_sum(decay: float) -> str:
        return f"sum(events * pow({decay}, -1 - ahead)) FILTER (WHERE ahead < 0)"

    series = (
        events.where("event_type IS NOT NULL")
        .groupBy(
            "booking_location",
            "event_type",
            *alias_exprs(ahead=f"{month_number('event_date')} - {origin}"),
        )
        .agg(*alias_exprs(events="count(*)"))
        .groupBy("booking_location", "event_type")
        .agg(
            *alias_exprs(
                months_known="-min(ahead)",
                recent=decayed_sum(LEVEL_DECAY),
                usual=decayed_sum(MIX_DECAY),
            ),
            *alias_exprs(
                **{
                    f"actual_{step}": f"sum(if(ahead = {step}, events, 0))"
                    for step in range(horizon_months)
                }
            ),
        )
        .where("months_known > 0")
    )
    # Months before a location's first event get no weight, so new locations aren't underestimated.
    total_weight = f"(1 - pow({LEVEL_DECAY}, max(months_known) {location_window})) / (1 - {LEVEL_DECAY}D)"
    level = f"sum(recent) {location_window} / ({total_weight})"
    type_share = f"coalesce(try_divide(usual, sum(usual) {location_window}), 0D)"
    month_entries = (
        {
            "year_month": month_start(f"{origin} + {step}"),
            "actual_count": f"actual_{step}",
        }
        for step in range(horizon_months)
    )
    return series.select(
        "*",
        *alias_exprs(forecast_count=f"double(floor({level} * {type_share} + 1 / 3))"),
    ).select(
        "booking_location",
        "event_type",
        explode_entries(month_entries),
        "forecast_count",
    )
