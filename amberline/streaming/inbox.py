"""Stream files from a landing directory into a store with exactly-once semantics.

An inbox has the subdirectories `event_feed` and `volume_feed`, holding CSV files with those tables' schemas.
Producers move complete files into place and never modify them afterwards. Structured Streaming tracks the
processed files, and each micro-batch goes through the same strict, splittable reader as a batch load.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from amberline.functions.sql import literal, alias_exprs, record
from amberline.schemas import TableSpec
from amberline.session import materialize, short_lived_scratch, run_concurrently
from amberline.sources.csv_files import QUARANTINE_COLUMNS, parse_csv, parsing
from amberline.sources.store import Store

FILES_PER_BATCH = 1_000
MALFORMED_TABLE = "malformed_deliveries"

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Inbox:
    spark: SparkSession
    path: str
    feeds: Sequence[TableSpec]
    files_per_batch: int = FILES_PER_BATCH

    def drain(
        self,
        store: Store,
        process_batch: Callable[..., object],
        progress_dir: str | None = None,
    ) -> None:
        """Process all pending files in micro-batches, then stop. Call again to pick up new files.

        `process_batch` receives one typed DataFrame per feed. Records that don't match the schema or lack a
        delivery_id are quarantined with their source file and line number.

        A batch's changes are committed atomically along with its batch ID. A batch that Spark replays after
        a restart is therefore either skipped as already committed, or has left no partial writes.
        """

        def commit_batch(files: list, batch_id: int) -> None:
            batch_key = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
            if store.notes.get("batch") == batch_key:
                return
            with short_lived_scratch(self.spark), store.publishing():
                batches = run_concurrently(
                    self.spark,
                    *(partial(self._read, feed, files) for feed in self.feeds),
                )
                malformed = reduce(
                    DataFrame.union,
                    (batch.select("feed", *QUARANTINE_COLUMNS) for batch in batches),
                )
                if not (
                    malformed := malformed.where("malformed IS NOT NULL")
                ).isEmpty():
                    store.append(MALFORMED_TABLE, malformed)
                process_batch(
                    *(
                        batch.where("malformed IS NULL").drop(
                            "feed", *QUARANTINE_COLUMNS
                        )
                        for batch in batches
                    )
                )
                store.notes["batch"] = batch_key

        query = (
            reduce(DataFrame.union, map(self._arrivals, self.feeds))
            .writeStream.foreachBatch(
                lambda files_df, batch_id: commit_batch(files_df.collect(), batch_id)
            )
            .option(
                "checkpointLocation", progress_dir or (store.folder / "_progress").path
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if "batch" not in store.notes:
            # No files have arrived yet. Commit an empty batch so that the tables exist for readers.
            commit_batch([], -1)

    def _arrivals(self, feed: TableSpec) -> DataFrame:
        """Stream the paths of a feed's new files, at most `files_per_batch` per trigger."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        # The default maxFileAge skips files more than a week older than the newest one.
        reader.options(
            maxFileAge="36500d",
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
        )
        return reader.load(f"{self.path}/{feed.name}").select(
            "path", *alias_exprs(feed=literal(feed.name))
        )

    def _read(self, feed: TableSpec, files: list) -> DataFrame:
        # Escape special characters because Spark readers treat paths as glob patterns.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
            for file in files
            if file.feed == feed.name
        ]
        missing_id_expr = (
            f"if(delivery_id IS NULL, string({record(feed.columns)}), NULL)"
        )
        with parsing(self.spark):
            return materialize(
                parse_csv(self.spark, paths, feed.columns).select(
                    *feed.columns,
                    "source_file",
                    "source_line",
                    *alias_exprs(
                        feed=literal(feed.name),
                        malformed=f"coalesce(malformed, {missing_id_expr})",
                    ),
                )
            )
