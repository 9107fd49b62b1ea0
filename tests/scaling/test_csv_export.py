from amberline.plans.loading.jobs import csv_export
from amberline.session import scratch_path
from tests.building import write_tables
from tests.traffic import NOTE_BYTES, measure_bytes_added, make_wide_events


def test_exports_are_profiled_on_read_without_scratch_copy(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", fact_events_raw=make_wide_events())
    scratch_dir = scratch_path(spark).removeprefix("file:").rpartition("/")[0]
    scratch_bytes, profile_df = measure_bytes_added(
        [scratch_dir],
        "*.parquet",
        lambda: csv_export(spark, data_dir, str(tmp_path / "out")),
    )
    root_cause_stats = profile_df.where(
        "export_name = 'events_clean' AND column_name = 'root_cause'"
    ).first()
    assert (root_cause_stats.row_count, root_cause_stats.text_length) == (
        4_000,
        NOTE_BYTES,
    )
    assert scratch_bytes < NOTE_BYTES / 4
