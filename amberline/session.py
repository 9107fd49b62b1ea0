"""Spark session setup, scratch space on shared storage, and concurrent execution of independent writes."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from amberline.folder import Folder

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables are partitioned by month, and listing a few hundred partitions isn't worth a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Grouping by month and slice overflows the small first-level hash map, which then only adds a lookup.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The JVM doesn't JIT-compile longer methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh reuses more plans per batch than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_PROPERTY = "amberline.scratch"
_scratch_roots: dict[tuple[str, str | None], Folder] = {}
_scratch_lock = threading.Lock()
# For each overridden setting: its original value, followed by the override from each active context.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("amberline").config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block.

    Concurrent contexts may exit in any order; a setting is restored when the last one exits.
    """
    token = object()
    try:
        with _settings_lock:
            for key, value in values.items():
                _setting_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[token] = value
            for key, value in values.items():
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in values:
                del _setting_overrides[spark, key][token]
                *earlier_values, value = _setting_overrides[spark, key].values()
                if not earlier_values:
                    del _setting_overrides[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, accessible to all executors.

    The directory is created under `spark.checkpoint.dir` and deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if scoped_dir := sc.getLocalProperty(_SCRATCH_PROPERTY):
        return f"{scoped_dir}/{uuid.uuid4().hex}"
    cache_key = (sc.applicationId, checkpoint_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            root = (
                Folder(spark, checkpoint_dir or tempfile.gettempdir())
                / f"amberline-{uuid.uuid4().hex}"
            )
            root.create_temporary()
            _scratch_roots[cache_key] = root
    return (_scratch_roots[cache_key] / uuid.uuid4().hex).path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Give this thread and its concurrent steps a scratch directory that is deleted when the context exits."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with Folder(spark, scratch_path(spark)).for_now() as folder:
        sc.setLocalProperty(_SCRATCH_PROPERTY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    This truncates the lineage: the rows are computed once, survive executor loss, and give
    the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
