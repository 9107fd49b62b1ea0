"""The pipeline from input tables to graded KRIs, shared by most jobs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from amberline.functions.grading import Scorecard
from amberline.operators import facts, indicators, scoring
from amberline.operators.dimensions import ReportingMonths
from amberline.schemas import CALENDAR, DEFAULT_CUTOFF, EVENTS, THRESHOLDS, VOLUME
from amberline.sources.tables import TableReader


@dataclass(frozen=True)
class RiskBook(TableReader):
    """Lazy access to a directory's input tables and the datasets derived from them as of a cutoff date."""

    cutoff: date = DEFAULT_CUTOFF

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.read(EVENTS)

    @cached_property
    def events(self) -> DataFrame:
        return facts.clean_events(self.raw_events, self.cutoff)

    @cached_property
    def volume(self) -> DataFrame:
        return self.read(VOLUME)

    @cached_property
    def months(self) -> ReportingMonths:
        return ReportingMonths.of(self.read(CALENDAR))

    @cached_property
    def thresholds(self) -> DataFrame:
        return self.read(THRESHOLDS)

    @cached_property
    def scorecard(self) -> Scorecard:
        return scoring.read_scorecard(self.thresholds)

    @cached_property
    def components(self) -> DataFrame:
        return indicators.components(self.events, self.volume, self.months)

    @cached_property
    def kris(self) -> DataFrame:
        return indicators.kris_from_components(self.components)
