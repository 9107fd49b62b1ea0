from amberline.schemas import EVENT_FEED, VOLUME_FEED
from amberline.streaming.jobs import refresh_folder
from tests.building import thresholds, volume, write_csv_file, write_tables
from tests.traffic import (
    NOTE_BYTES,
    make_scattered_updates,
    measure_shuffle_bytes,
    make_wide_events,
)


def test_stored_events_are_not_shuffled(spark, tmp_path, as_if_large):
    events = make_wide_events()
    april_volumes = [volume("2025-04-10")]
    data_dir = write_tables(
        tmp_path / "data",
        fact_events_raw=events,
        fact_volume_daily=april_volumes,
        kri_thresholds=thresholds(),
    )
    write_csv_file(
        tmp_path / "in/event_feed/1.csv", EVENT_FEED, make_scattered_updates(events)
    )
    write_csv_file(tmp_path / "in/volume_feed/1.csv", VOLUME_FEED, [])
    shuffle_bytes, (kris,) = measure_shuffle_bytes(
        spark, lambda: refresh_folder(spark, data_dir, str(tmp_path / "in")).collect()
    )
    assert kris.kri_01_incident_rate_per_1k_txn == 125
    assert 0 < shuffle_bytes < NOTE_BYTES / 4
