"""Shared file source, sinks and checkpointing for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tracksieve.session import create_small_dataframe
from tracksieve.sources.files import (
    list_dir,
    is_file,
    is_committed,
    read_parquet_files,
    overwrite_output,
)
from tracksieve.sources.published import PublishedTable

# State grows with the feed, so keep it off-heap and checkpoint only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores files over a week older than the newest, which could skip backfills.
_UNBOUNDED_AGE = "36500d"


@dataclass(frozen=True)
class StreamJobConfig:
    """Source, output and trigger settings for a streaming job.

    ``output`` contains the job's ``table`` and ``checkpoint``; restarting with the same output
    resumes from the checkpoint. A micro-batch is triggered every ``interval``, such as
    ``"1 minute"``. Without an interval, the job processes all available files and stops.
    """

    spark: SparkSession
    source: str
    output: str
    interval: str | None = None
    files_per_batch: int = 1_000

    @property
    def table_path(self) -> str:
        """Path to the job's output table."""
        return f"{self.output}/table"

    def read_source(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files at ``source`` as a stream."""
        path = self.source
        if is_file(self.spark, path):
            # The file stream source accepts a directory or glob, but not a plain file path.
            parent_dir, sep, filename = path.rpartition("/")
            path = f"{parent_dir}{sep}{{{filename}}}"
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _UNBOUNDED_AGE
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def on_new_rows(
        self, schema: str, key: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Deduplicate by ``key`` across batches; pass new rows and the batch ID to ``process_batch``.

        Streaming ``dropDuplicates`` shuffles every row, so a hot key would overload one task.
        Counting avoids this skew through map-side partial aggregation. The state holds a count
        per key, and a key is new if the current batch accounts for its entire count.
        """

        def process_new_rows(running_counts: DataFrame, batch_id: int) -> None:
            running_counts.persist()
            try:
                batch_files = [
                    unquote(row.file)
                    for row in running_counts.filter("file IS NOT NULL").collect()
                ]
                batch_df = read_parquet_files(
                    running_counts.sparkSession, batch_files, schema
                )
                batch_counts = batch_df.groupBy(key).agg(
                    F.count("*").alias("sent"), F.first(F.struct("*")).alias("row")
                )
                key_totals = running_counts.filter("file IS NULL")
                is_new = batch_counts[key].eqNullSafe(key_totals.key) & (
                    key_totals["count"] <= batch_counts.sent
                )
                process_batch(
                    batch_counts.join(key_totals, is_new, "semi").select("row.*"),
                    batch_id,
                )
            finally:
                running_counts.unpersist()

        # Also count rows by source file so that each batch can identify its input files.
        keys = self.read_source(
            StructType([StructType.fromDDL(schema)[key]])
        ).selectExpr(f"stack(2, {key}, NULL, NULL, _metadata.file_path) AS (key, file)")
        return self.on_change(keys.groupBy("key", "file").count(), process_new_rows)

    def append(self, batch_df: DataFrame, batch_id: int, *partition_by: str) -> None:
        """Append a batch to a Parquet table. A replayed batch overwrites its own partition."""
        path = f"{self.table_path}/batch={batch_id}"
        overwrite_output(
            batch_df, path, "parquet", partitionBy=list(partition_by) or None
        )

    def read_appended(self, schema: StructType) -> DataFrame:
        """Read the committed batches written by ``append``. Only the latest can be uncommitted."""
        dir_name_parts = (
            name.partition("batch=") for name in list_dir(self.spark, self.table_path)
        )
        last_batch_id = max(
            (int(batch_id) for _, _, batch_id in dir_name_parts if batch_id),
            default=None,
        )
        if last_batch_id is None:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        last_committed_id = (
            last_batch_id
            if is_committed(self.spark, f"{self.table_path}/batch={last_batch_id}")
            else last_batch_id - 1
        )
        table = self.spark.read.schema(f"{schema.toDDL()}, batch bigint").parquet(
            self.table_path
        )
        return table.filter(f"batch <= {last_committed_id}").select(schema.names)

    def publish(
        self, aggregate_df: DataFrame, build_report: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """After each batch, overwrite the table with a report built from a small running aggregate."""

        def replace_table(state_df: DataFrame, _batch_id: int) -> None:
            PublishedTable(state_df.sparkSession, self.table_path).replace(
                build_report(state_df)
            )

        return self._start(
            aggregate_df.writeStream.outputMode("complete").foreachBatch(replace_table)
        )

    def on_change(
        self, aggregate_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass a large aggregate's updated rows and the batch ID to ``process_batch`` each batch."""
        return self._start(
            aggregate_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def read_published(self) -> DataFrame:
        """Read the latest version of a table that is overwritten after each batch."""
        return PublishedTable(self.spark, self.table_path).read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        ).trigger(**trigger)
        # Explicit session settings take precedence. A query copies the config at startup, so the
        # defaults can be unset immediately afterwards.
        unset_keys = [
            key
            for key in _STATE_STORE_DEFAULTS
            if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)
