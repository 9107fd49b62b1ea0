from collections import Counter

from amberline.plans.refresh.jobs import event_history
from tests.building import write_tables
from tests.traffic import (
    NOTE_BYTES,
    make_scattered_updates,
    measure_shuffle_bytes,
    make_wide_events,
)


def test_events_without_updates_are_not_shuffled(spark, tmp_path, as_if_large):
    events = make_wide_events()
    data_dir = write_tables(
        tmp_path, fact_events_raw=events, event_feed=make_scattered_updates(events)
    )
    shuffle_bytes, history_rows = measure_shuffle_bytes(
        spark, lambda: event_history(spark, data_dir).collect()
    )
    version_counts = Counter((row.version_no, row.is_current) for row in history_rows)
    assert version_counts == {(1, True): 3_875, (1, False): 125, (2, True): 125}
    assert 0 < shuffle_bytes < NOTE_BYTES / 3
