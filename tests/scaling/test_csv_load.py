import pytest
from pyspark.errors import PythonException

from amberline.plans.loading.jobs import load_star_schema
from amberline.schemas import EVENTS, STAR_SCHEMA
from amberline.session import scratch_path, settings
from amberline.sources.csv_files import read_csv, write_csv
from amberline.sources.csv_records import read_csv_records
from tests.building import event, make_df, write_csv_file
from tests.comparing import assert_same_rows
from tests.traffic import NOTE_BYTES, measure_bytes_added, make_wide_events


def test_records_are_loaded_without_scratch_copy(spark, tmp_path):
    for spec in STAR_SCHEMA:
        write_csv_file(
            tmp_path / f"csv/{spec.name}.csv",
            spec,
            make_wide_events() if spec is EVENTS else [],
        )
    scratch_dir = scratch_path(spark).removeprefix("file:").rpartition("/")[0]
    scratch_bytes, profile_df = measure_bytes_added(
        [scratch_dir],
        "*.parquet",
        lambda: load_star_schema(spark, str(tmp_path / "csv"), str(tmp_path / "out")),
    )
    assert (
        profile_df.where("column_name = 'root_cause'").first().text_length == NOTE_BYTES
    )
    assert scratch_bytes < NOTE_BYTES / 4


def test_compressed_csv_round_trip_is_lossless(spark, tmp_path):
    events_df = make_df(
        spark,
        EVENTS,
        [event("E1", root_cause='two\n"lines"'), event("E2", root_cause="")],
    )
    write_csv(events_df, str(tmp_path / "t"), compression="gzip")
    assert list(tmp_path.rglob("*.csv.gz"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t"), EVENTS.columns).collect(),
        events_df.collect(),
    )


def test_read_fails_when_file_splits_change_between_passes(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n" * 100)
    records_df = read_csv_records(spark, str(tmp_path), 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        with pytest.raises(PythonException, match="other blocks"):
            records_df.collect()
