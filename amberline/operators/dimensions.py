"""Calendar generation and dimension lookups for the fact tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amberline.functions.dates import month_number, quarter_label
from amberline.functions.sql import literal, alias_exprs
from amberline.schemas import SLICE_KEYS
from amberline.skew.joins import skew_aware_join


@dataclass(frozen=True)
class ReportingMonths:
    """The months with a month-end backlog snapshot, as `month_number` values.

    There are only twelve per year regardless of fact table size, so they are inlined into query plans as
    literals, which avoids a range join against the calendar.
    """

    numbers: tuple[int, ...]

    @classmethod
    def of(cls, calendar: DataFrame) -> "ReportingMonths":
        months = month_ends(calendar).selectExpr(month_number("month_end")).collect()
        return cls(tuple(sorted(number for (number,) in months)))

    @property
    def first(self) -> int:
        return min(self.numbers, default=0)

    @property
    def last(self) -> int:
        return max(self.numbers, default=-1)

    def include(self, month_expr: str) -> str:
        """Return a SQL predicate that checks whether `month_expr` is a reporting month."""
        if len(self.numbers) == self.last - self.first + 1:
            return f"({month_expr} >= {self.first} AND {month_expr} <= {self.last})"
        return f"{month_expr} IN {self.numbers}"

    def starting_with(self, start: str, end: str) -> str:
        """Return a SQL array of month `start` plus the later months through `end` within the calendar range.

        Clamping to the calendar means a placeholder date decades away adds one month instead of hundreds.
        """
        first = f"greatest({start} + 1, {self.first})"
        last = f"least({end}, {self.last})"
        return f"if({first} <= {last}, concat(array({start}), sequence({first}, {last})), array({start}))"


def month_ends(calendar: DataFrame) -> DataFrame:
    """Return the month-end date of every month present in the calendar."""
    return (
        calendar.where("date IS NOT NULL")
        .select(*alias_exprs(month_end="last_day(date)"))
        .distinct()
    )


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a calendar with one row per day from `start_date` to `end_date`, inclusive."""
    days = spark.range(max((end_date - start_date).days + 1, 0))
    return _with_date_attributes(
        days.select(*alias_exprs(date=f"date_add({literal(start_date)}, int(id))"))
    )


def find_missing_calendar_days(
    calendar: DataFrame, events: DataFrame, volume: DataFrame
) -> DataFrame:
    """Return the rows missing from the calendar for every year referenced by a fact date."""
    event_years = events.selectExpr(
        "explode(array(year(event_date), year(close_date), year(due_date)))"
    )
    years = (
        event_years.union(volume.select(F.year("date")))
        .toDF("year")
        .dropna()
        .distinct()
    )
    days = years.select(
        *alias_exprs(
            date="explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31)))"
        )
    )
    return _with_date_attributes(days.join(calendar, "date", "anti"))


def with_dimensions(
    events: DataFrame,
    calendar: DataFrame,
    locations: DataFrame,
    teams: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Enrich each event's identifying and slice columns with dimension attributes. Left joins keep every event."""
    date_attributes = ["year", "month_name", "quarter", "week"]
    dimensions = {
        "event_date": calendar.select(
            *alias_exprs(event_date="date"), *date_attributes
        ),
        "team": teams.select("team", *alias_exprs(team_known="true")),
        "product": products.select("product", *alias_exprs(product_known="true")),
        "booking_location": locations.select(
            "booking_location",
            *alias_exprs(listed_region="region", location_known="true"),
        ),
    }
    event_columns = ["event_id", "event_type", "event_date", *SLICE_KEYS]
    enriched = events.select(*event_columns)
    for join_key, dimension in dimensions.items():
        enriched = skew_aware_join(
            enriched,
            dimension.dropna(subset=join_key),
            [join_key],
            ["event_id"],
            "left",
        )
    flags = ("location_known", "team_known", "product_known")
    return enriched.select(
        *event_columns,
        *date_attributes,
        "listed_region",
        *alias_exprs(**{flag: f"{flag} IS NOT NULL" for flag in flags}),
    )


def _with_date_attributes(days: DataFrame) -> DataFrame:
    # The week is the ISO week but the year is the calendar year, so 31 December can be in week 1.
    return days.select(
        "date",
        *alias_exprs(
            year="year(date)",
            month="month(date)",
            month_name="monthname(date)",
            quarter=quarter_label("date"),
            week="weekofyear(date)",
        ),
    )
