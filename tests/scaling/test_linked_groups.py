from datetime import date, timedelta

from amberline.operators import linking
from amberline.schemas import EVENTS
from tests.building import event, make_df


def test_partition_count_scales_with_event_count(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(linking, "EVENTS_PER_TASK", 20, raising=False)
    # Forty event pairs on consecutive days, plus a skewed key that is spread across several salt buckets.
    paired_events = [
        event(f"P{n:02}", date(2025, 1, 1) + timedelta(n % 2), root_cause=str(n // 2))
        for n in range(80)
    ]
    skewed_events = [event(f"C{n:03}", root_cause="Outage") for n in range(320)]
    partition_counts = []
    original_materialize = linking.materialize

    def materialize_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    rows = linking.find_linked_groups(
        make_df(spark, EVENTS, paired_events + skewed_events)
    ).collect()
    expected = {("C000", 320), *((f"P{n:02}", 2) for n in range(0, 80, 2))}
    assert (
        len(rows) == 400
        and {(row.group_id, row.group_size) for row in rows} == expected
    )
    assert partition_counts[0] >= 20
