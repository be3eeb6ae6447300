"""Run streaming queries with exactly-once writes to a warehouse."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulselake.functions.times import format_interval
from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from pulselake.sources.journal import Change, Journal
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse

# Whether Spark runs a no-data micro-batch to emit the windows finalized by the previous batch.
CLOSE_WINDOWS_WHEN_IDLE = "spark.sql.streaming.noDataMicroBatches.enabled"

# Sentinel timestamp later than the end of any valid event's window.
_MAX_TIMESTAMP_SQL = "TIMESTAMP '+20000-01-01 00:00:00Z'"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its 1-based number, and the transaction that stages its writes."""

    rows: DataFrame
    number: int
    change: Change


class StreamJob:
    """A group of streaming queries. Every run mode resumes from the job's checkpoint directory.

    - `start` keeps running until its queries are stopped.
    - `run` processes the available input and returns, leaving open windows in the checkpoint.
    - `drain` does the same, then closes all windows. Use it only when no more input will arrive.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, checkpoint_dir: str
    ) -> None:
        self.warehouse = Warehouse(spark, output_dir)
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self._files = Files(spark, checkpoint_dir)
        self._signals = f"{self.checkpoint_dir}/signals"
        self._writers: dict[str, DataStreamWriter] = {}
        self._holding_windows: list[str] = []

    def start(self, trigger_interval: timedelta) -> list[StreamingQuery]:
        """Start all queries in the background with a processing-time trigger."""
        self._refuse_if_drained()
        return [
            writer.trigger(processingTime=format_interval(trigger_interval)).start()
            for writer in self._writers.values()
        ]

    def run(self) -> list[StreamingQuery]:
        """Process all available input and return the terminated queries for progress reporting."""
        self._refuse_if_drained()
        return self._run(self._writers)

    def drain(self) -> list[StreamingQuery]:
        """Process all available input and flush the open windows. Call again if interrupted."""
        spark = self.warehouse.spark
        with temporary_settings(spark, {CLOSE_WINDOWS_WHEN_IDLE: "false"}):
            self._run(self._writers)
        if not self._is_drained():
            self._files.write_text(f"{self._signals}/_drain", "drain\n")
            self._files.move(f"{self._signals}/_drain", f"{self._signals}/drain")
        with temporary_settings(spark, {CLOSE_WINDOWS_WHEN_IDLE: "true"}):
            return self._run(self._holding_windows)

    def with_watermark(self, df: DataFrame, ts_col: str, delay: timedelta) -> DataFrame:
        """Apply a watermark that `drain` can advance past every window using a sentinel row."""
        self._files.make_folder(self._signals)
        # Null checks inferred from later joins run before the watermark; empty strings pass them.
        placeholders = (
            F.lit("").alias(name) for name, dtype in df.dtypes if dtype == "string"
        )
        signal_df = df.sparkSession.readStream.text(self._signals)
        signal_df = signal_df.select(
            F.expr(_MAX_TIMESTAMP_SQL).alias(ts_col),
            F.expr("true AS is_signal"),
            *placeholders,
        )
        return (
            df.unionByName(signal_df, allowMissingColumns=True)
            .withWatermark(ts_col, format_interval(delay))
            # Reference the event-time column to prevent predicate pushdown past the watermark.
            .filter(f"is_signal IS NULL OR {ts_col} <> {_MAX_TIMESTAMP_SQL}")
            .drop("is_signal")
        )

    def add_query(
        self,
        df: DataFrame,
        tables: list[Table],
        stage_batch: Callable[[MicroBatch], object],
        *,
        mode: str = "append",
        holds_windows: bool = False,
    ) -> None:
        """Register a query that writes each micro-batch of `df` to `tables` in one transaction.

        `stage_batch` stages the writes. Set `holds_windows` if the query buffers rows in state
        until the watermark passes them.
        """
        query_name = tables[0].name
        checkpoint_path = f"{self.checkpoint_dir}/{query_name}"
        for table in tables:
            table.create()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, so include the query id for uniqueness.
            query_id = json.loads(self._files.read_text(f"{checkpoint_path}/metadata"))[
                "id"
            ]
            change_id = f"stream-{query_id}-{batch_id}"
            journal = Journal(self.warehouse, *tables)
            if journal.is_applied(change_id):
                # Spark only commits a batch's state if the batch is fully evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            with journal.change(change_id) as change:
                stage_batch(MicroBatch(batch_df, batch_id + 1, change))

        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint_path
        )
        self._writers[query_name] = writer.foreachBatch(write_batch)
        if holds_windows:
            self._holding_windows.append(query_name)

    def add_append(
        self, df: DataFrame, table: Table, *, holds_windows: bool = False
    ) -> None:
        """Register a query that appends `df` to a single table."""
        self.add_query(
            df,
            [table],
            lambda batch: batch.change.append(table, batch.rows),
            holds_windows=holds_windows,
        )

    def _run(self, query_names: Iterable[str]) -> list[StreamingQuery]:
        """Run queries sequentially, since a query may read the output of an earlier one."""
        queries: list[StreamingQuery] = []
        for name in query_names:
            queries.append(self._writers[name].trigger(availableNow=True).start())
            try:
                queries[-1].awaitTermination()
            finally:
                queries[-1].stop()
        return queries

    def _is_drained(self) -> bool:
        return self._files.exists(f"{self._signals}/drain")

    def _refuse_if_drained(self) -> None:
        if self._holding_windows and self._is_drained():
            raise RuntimeError(
                f"{self.checkpoint_dir} was drained and would drop all further rows"
            )
