import random
from datetime import date, timedelta
from itertools import combinations

from amberline.operators.linking import find_linked_groups
from amberline.plans.analysis.jobs import linked_event_groups
from amberline.plans.book import RiskBook
from amberline.schemas import EVENTS
from tests.building import event, make_df
from tests.comparing import assert_same_rows


def reference_event_groups(events: list) -> list[tuple]:
    groups = {row.event_id: {row} for row in events}
    by_location_and_cause = {}
    for row in events:
        if row.root_cause is not None:
            by_location_and_cause.setdefault(
                (row.booking_location, row.root_cause), []
            ).append(row)
    for a, b in (
        pair
        for rows in by_location_and_cause.values()
        for pair in combinations(rows, 2)
    ):
        same_product_or_team = a.product == b.product or (
            a.team is not None and a.team == b.team
        )
        if (
            same_product_or_team
            and abs((a.event_date - b.event_date).days) <= 1
            and b not in groups[a.event_id]
        ):
            merged = groups[a.event_id] | groups[b.event_id]
            groups.update({row.event_id: merged for row in merged})
    return [
        (
            event_id,
            min(row.event_id for row in group),
            len(group),
            min(row.event_date for row in group),
            max(row.event_date for row in group),
        )
        for event_id, group in groups.items()
        if len(group) > 1
    ]


def make_event_on_day(
    event_number: int, day_offset: int, team: object, product: object
) -> dict:
    event_date = date(2024, 1, 1) + timedelta(day_offset)
    return event(
        f"E{event_number:04}",
        event_date,
        root_cause="Outage",
        team=team and str(team),
        product=str(product),
    )


def test_groups_match_reference_on_sample_data(spark, small_dir):
    expected = reference_event_groups(RiskBook(spark, small_dir).events.collect())
    assert_same_rows(linked_event_groups(spark, small_dir).collect(), expected)


def test_groups_match_reference_on_edge_case_data(spark, awkward_dir, as_if_large):
    expected = reference_event_groups(RiskBook(spark, awkward_dir).events.collect())
    assert_same_rows(linked_event_groups(spark, awkward_dir).collect(), expected)


def test_disconnected_groups_with_overlapping_dates_are_not_merged(spark):
    randrange = random.Random(5).randrange
    events_df = make_df(
        spark,
        EVENTS,
        [
            make_event_on_day(n, randrange(90), randrange(14) or None, randrange(14))
            for n in range(600)
        ],
    )
    assert_same_rows(
        find_linked_groups(events_df).collect(),
        reference_event_groups(events_df.collect()),
    )


def test_long_chain_of_alternating_team_and_product_links_forms_one_group(spark):
    chain = [
        make_event_on_day(n, n, team=1 + n // 2, product=(n + 1) // 2)
        for n in range(600)
    ]
    groups = find_linked_groups(make_df(spark, EVENTS, chain)).collect()
    assert len(groups) == 600
    assert {(row.group_id, row.group_size) for row in groups} == {("E0000", 600)}
