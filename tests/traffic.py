"""Helpers to measure shuffle and storage bytes, and to generate rows wide enough to make them measurable."""

import random
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from tests.building import make_delivery, event

NOTE_BYTES = 4_000_000


def measure_bytes_added(
    directories: list[str], pattern: str, action: Callable[[], object]
) -> tuple[int, object]:
    """Run `action` and return the total size of new matching files in `directories`, along with its result."""

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file for directory in directories for file in Path(directory).rglob(pattern)
        ):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    sizes_before, result = get_file_sizes(), action()
    return (
        sum(
            size for file, size in get_file_sizes().items() if file not in sizes_before
        ),
        result,
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, object]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return measure_bytes_added(
        [local_dir.getPath() for local_dir in local_dirs], "shuffle_*.data", action
    )


def make_wide_events(count: int = 4_000) -> list[dict]:
    """Generate three months of events with random, poorly compressible `root_cause` text totaling `NOTE_BYTES`."""
    random_bytes = random.Random(0).randbytes
    return [
        event(
            f"E{n:05}",
            f"2025-0{1 + n % 3}-10",
            root_cause=random_bytes(NOTE_BYTES // count // 2).hex(),
        )
        for n in range(count)
    ]


def make_scattered_updates(events: list[dict]) -> list[dict]:
    """Generate deliveries that move every 32nd event to April, affecting every ID range and month partition."""
    return [
        make_delivery(n, event(row["event_id"], "2025-04-10"))
        for n, row in enumerate(events[::32])
    ]
