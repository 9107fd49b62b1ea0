from collections import Counter

from amberline.plans.refresh.jobs import events_upsert
from tests.building import write_tables
from tests.traffic import (
    NOTE_BYTES,
    make_scattered_updates,
    measure_shuffle_bytes,
    make_wide_events,
)


def test_upsert_avoids_shuffling_most_unchanged_events(spark, tmp_path, as_if_large):
    events = make_wide_events()
    data_dir = write_tables(
        tmp_path, fact_events_raw=events, event_feed=make_scattered_updates(events)
    )
    shuffle_bytes, merged = measure_shuffle_bytes(
        spark, lambda: events_upsert(spark, data_dir).collect()
    )
    assert Counter(row.outcome for row in merged) == {
        "updated": 125,
        "unchanged": 3_875,
    }
    assert 0 < shuffle_bytes < NOTE_BYTES / 4
