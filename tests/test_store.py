from pathlib import Path
from types import SimpleNamespace

import pytest

from amberline.session import (
    materialize,
    scratch_path,
    short_lived_scratch,
    run_concurrently,
)
from amberline.sources.store import Layout, Store


def make_key_value_df(spark, *rows: str):
    return spark.sql(
        f"SELECT string(col1) AS k, col2 AS v FROM VALUES {', '.join(rows)}"
    )


def contents(spark, store_dir, table_name="t") -> list:
    return sorted(
        map(tuple, Store(spark, str(store_dir)).read(table_name).collect()), key=repr
    )


def test_publish_replaces_table_without_deleting_files(spark, tmp_path):
    Store(spark, str(tmp_path)).publish("t", make_key_value_df(spark, "('old', 1)"))
    files_before = set(tmp_path.rglob("*"))
    store = Store(spark, str(tmp_path))
    previous_paths = store.paths("t")
    store.publish("t", make_key_value_df(spark, "('new', 2)"))
    assert contents(spark, tmp_path) == [("new", 2)]
    assert files_before < set(tmp_path.rglob("*"))
    assert store.superseded() == previous_paths


def test_failed_publish_commits_no_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("t", make_key_value_df(spark, "('old', 1)"))
    with pytest.raises(KeyboardInterrupt), store.publishing():
        store.replace_all(
            {
                "t": make_key_value_df(spark, "('new', 2)"),
                "other": make_key_value_df(spark, "('x', 0)"),
            }
        )
        assert contents(spark, tmp_path) == [("old", 1)]
        raise KeyboardInterrupt
    assert contents(spark, tmp_path) == [("old", 1)]
    assert store.names == ["t"]


def test_upsert_updates_inserts_and_deletes_by_key(spark, tmp_path):
    with Store(spark, str(tmp_path)).publishing() as store:
        store.upsert(
            "t",
            make_key_value_df(spark, "('a', 1)", "('b', 1)", "('c', 1)", "(NULL, 1)"),
            ["k"],
        )
        store.upsert(
            "t", make_key_value_df(spark, "('a', 2)", "(NULL, 2)", "('d', 2)"), ["k"]
        )
        store.upsert(
            "t",
            make_key_value_df(spark, "('a', 3)"),
            ["k"],
            touched=make_key_value_df(spark, "('a', 0)", "('b', 0)"),
        )
        store.append("t", make_key_value_df(spark, "('a', 4)"))
    assert contents(spark, tmp_path) == [
        ("a", 3),
        ("a", 4),
        ("c", 1),
        ("d", 2),
        (None, 2),
    ]


def test_incremental_writes_skip_unaffected_files_and_keep_single_scan_plan(
    spark, tmp_path, as_if_large, capsys
):
    def make_dated_df(*rows: tuple[int, int]):
        values = ", ".join(f"({key}, DATE '2025-{month:02}-10')" for key, month in rows)
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(k, day)")

    with Store(spark, str(tmp_path)).publishing() as store:
        store.replace(
            "t", make_dated_df((-1, 1), (-2, 2), (-3, 3), (-4, 3)), Layout("day", ["k"])
        )
        (base_path,) = store.paths("t")
        for n in range(10):
            store.append("t", make_dated_df((n, 1)))
            store.upsert("t", make_dated_df((-3, 3 + n)), ["k"])
    assert [
        Path(path).parent.name
        for path in store.superseded()
        if path.startswith(base_path)
    ] == ["_month=2025-03-01"]
    assert len(list(tmp_path.rglob("_month=2025-02-01/*.parquet"))) == 1
    months = {key: day.month for key, day in contents(spark, tmp_path)}
    assert (
        months == {-1: 1, -2: 2, -3: 12, -4: 3} | dict.fromkeys(range(10), 1)
        and store.read("t").count() == 14
    )
    store.read("t").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert long_lived_df.count() == materialize(long_lived_df).count() == 3


def test_stale_writer_fails_on_write_conflict(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    Store(spark, str(tmp_path)).publish("t", make_key_value_df(spark, "('first', 1)"))
    with pytest.raises(FileExistsError):
        stale_store.publish("t", make_key_value_df(spark, "('second', 2)"))
    assert contents(spark, tmp_path) == [("first", 1)]


def test_write_outside_publishing_context_raises(spark, tmp_path):
    with pytest.raises(RuntimeError):
        Store(spark, str(tmp_path)).replace("t", make_key_value_df(spark, "('a', 1)"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
