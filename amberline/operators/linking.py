"""Grouping of events that probably stem from the same underlying failure.

Two events are linked if they share a location and a root cause, are at most one day apart, and share the
product or the team. Groups are the connected components of that graph, found without enumerating edges:

1. Events with the same location, cause, day, team and product are aggregated into one cell. However many
   events an outage produces, each location and cause has at most days * teams * products cells, which
   bounds every window partition below.
2. Cells are sessionized into runs of consecutive days, once per product and once per team. Each cell
   belongs to one run of each kind and connects the two.
3. Run labels are propagated through shared cells until every cell's two labels are equal.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from amberline.functions.sql import ROWS_THROUGH_CURRENT, alias_exprs, over
from amberline.session import materialize, settings
from amberline.skew.joins import skew_aware_join

_FAILURE_KEYS = ["booking_location", "root_cause"]
_CELL_KEYS = [*_FAILURE_KEYS, "event_date", "team", "product"]
_ORDER_BY_DAY = "event_date, first_id"
# Most groups are small and converge immediately; the rest get more merge iterations per sweep.
_MERGES_IN_FIRST_SWEEP = 1
_MERGES_IN_LATER_SWEEPS = 4
# Each task buffers its rows in several sorts at once, so partitions are much smaller than Spark's default.
EVENTS_PER_TASK = 200_000
_SHUFFLED_BYTES_PER_EVENT = 40
_TASKS_PER_SALT = 8


def find_linked_groups(events: DataFrame) -> DataFrame:
    """Return each event in a group of two or more, with the group's minimum ID, size, and first and last date.

    The partition count scales with the event count to bound task size, regardless of the session's setting.
    """
    spark = events.sparkSession
    events_with_cause = events.where("root_cause IS NOT NULL")
    num_partitions = max(
        events_with_cause.count() // EVENTS_PER_TASK + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            EVENTS_PER_TASK * _SHUFFLED_BYTES_PER_EVENT
        ),
    }
    with settings(spark, shuffle_conf):
        return _assign_event_groups(
            events_with_cause, salts=num_partitions // _TASKS_PER_SALT + 1
        )


def _assign_event_groups(events: DataFrame, salts: int) -> DataFrame:
    cells = _merge_runs(_sessionize_cells(events, salts))
    group_window = over(["by_product"])
    group_exprs = {
        "group_id": f"min(first_id) {group_window}",
        "group_size": f"sum(cell_size) {group_window}",
        "first_date": f"min(event_date) {group_window}",
        "last_date": f"max(event_date) {group_window}",
    }
    grouped_cells = materialize(
        cells.select(
            *_CELL_KEYS, "first_id", "cell_size", *alias_exprs(**group_exprs)
        ).where("group_size > 1")
    )
    # Most cells contain a single event, identified by `first_id`. Only multi-event cells are joined back.
    singleton_events = grouped_cells.where("cell_size = 1").select(
        *alias_exprs(event_id="first_id"), *group_exprs
    )
    multi_event_cells = grouped_cells.where("cell_size > 1").select(
        *_CELL_KEYS, *group_exprs
    )
    joined_events = skew_aware_join(
        events, multi_event_cells, _CELL_KEYS, spread_by=["event_id"]
    ).select("event_id", *group_exprs)
    return singleton_events.union(materialize(joined_events))


def _sessionize_cells(events: DataFrame, salts: int) -> DataFrame:
    """Build the candidate cells for linking, with IDs for their two runs and their `episode` of consecutive days."""
    # min() on strings uses a sort-based aggregate, so shuffle first to avoid sorting an entire
    # file split. Salting spreads a skewed cell across several tasks.
    cells = (
        events.select(
            *_CELL_KEYS,
            "event_id",
            *alias_exprs(salt=f"pmod(xxhash64(event_id), {salts})"),
        )
        .repartition(*_CELL_KEYS, "salt")
        .groupBy(*_CELL_KEYS, "salt")
        .agg(*alias_exprs(first_id="min(event_id)", cell_size="count(*)"))
        .repartition(*_FAILURE_KEYS)
        .groupBy(*_CELL_KEYS)
        .agg(*alias_exprs(first_id="min(first_id)", cell_size="sum(cell_size)"))
        # Sort first so that the generated IDs are deterministic across task retries.
        .sortWithinPartitions(*_FAILURE_KEYS, "event_date", "first_id")
        .select("*", *alias_exprs(cell_no="monotonically_increasing_id()"))
    )
    is_candidate = f"cell_size > 1 OR {_is_within_one_day('lag', _FAILURE_KEYS)} OR {_is_within_one_day('lead', _FAILURE_KEYS)}"
    cells = (
        _with_columns(cells, has_company=is_candidate)
        .where("has_company")
        .drop("has_company")
    )
    cells = _with_run_id(cells, "episode", within=[])
    cells = _with_run_id(cells, "by_product", within=["episode", "product"])
    cells = _with_run_id(cells, "by_team", within=["episode", "team"])
    # A cell with a null team is linked by product only.
    return _with_columns(cells, by_team="if(team IS NULL, cell_no, by_team)")


def _with_run_id(cells: DataFrame, run_column: str, within: list[str]) -> DataFrame:
    """Add `run_column`, labelling each run of consecutive days with the `cell_no` of its first cell."""
    keys = [*within, *_FAILURE_KEYS]
    cells = _with_columns(
        cells, **{run_column: f"if({_is_within_one_day('lag', keys)}, NULL, cell_no)"}
    )
    return _with_columns(
        cells,
        **{
            run_column: f"last({run_column}, true) {over(keys, _ORDER_BY_DAY, ROWS_THROUGH_CURRENT)}"
        },
    )


def _is_within_one_day(offset_func: str, keys: list[str]) -> str:
    """Return a SQL predicate for whether the previous (`lag`) or next (`lead`) cell is at most one day away."""
    return f"abs(datediff(event_date, {offset_func}(event_date) {over(keys, _ORDER_BY_DAY)})) <= 1"


def _merge_runs(cells: DataFrame) -> DataFrame:
    """Propagate run labels until `by_product` identifies each cell's connected component.

    Each run adopts the label of one adjacent run, so runs that choose the same label merge. Choosing by
    a reseeded hash shrinks even a long chain by a constant fraction per iteration. Components never span
    more than one `episode`, so the merges in a sweep share one shuffle and later sweeps skip converged episodes.
    """
    converged_dfs = []
    seeds = count()
    while True:
        for _ in range(
            _MERGES_IN_LATER_SWEEPS if converged_dfs else _MERGES_IN_FIRST_SWEEP
        ):
            seed = next(seeds)
            for run_column, other_column in (
                ("by_product", "by_team"),
                ("by_team", "by_product"),
            ):
                label_expr = f"min_by({other_column}, xxhash64({seed}, {other_column}))"
                cells = _with_columns(
                    cells,
                    **{
                        run_column: f"{label_expr} {over([run_column, *_FAILURE_KEYS])}"
                    },
                )
        is_converged = (
            f"bool_and(by_product = by_team) {over(['episode', *_FAILURE_KEYS])}"
        )
        cells = materialize(_with_columns(cells, settled=is_converged))
        converged_dfs.append(cells.where("settled"))
        cells = cells.where("NOT settled")
        if cells.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        cells = cells.repartition(*_FAILURE_KEYS)


def _with_columns(df: DataFrame, **exprs: str) -> DataFrame:
    return df.withColumns(dict(zip(exprs, alias_exprs(**exprs))))
