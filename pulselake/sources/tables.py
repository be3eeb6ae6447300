"""Tables stored as directories of plain Parquet files with a fixed schema and layout."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from enum import Enum, auto
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.times import DAY, is_in_dates, period_number, utc_date
from pulselake.schemas import Schema, to_ddl
from pulselake.session import temporary_settings
from pulselake.sources.files import Files, create_file_stream_reader, escape_glob

# Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
_MICROSECOND_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Without this, a union of single-partition DataFrames collapses into one partition.
_DISABLE_UNION_OUTPUT_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}


class Layout(Enum):
    """Strategy for distributing rows across output files."""

    AS_READ = auto()  # No shuffle: keeps the input partitioning.
    BALANCED = auto()  # Evenly sized files, regardless of skew across dates.
    CLUSTERED = auto()  # Files are range-partitioned by the sort columns.


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by the date column `partition_by`.

    If `date_of` names a timestamp column, the partition is its UTC date and is derived on write.
    The files of a partitioned table are named `<partition directory>/<file>`.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    date_of: str | None = None
    sort_by: tuple[str, ...] = ()
    layout: Layout = Layout.BALANCED
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._files.make_folder(self.path)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table or only the given date partitions. Supports empty tables."""
        df = self._reader.parquet(self.path).selectExpr(*self.schema)
        return df if dates is None else df.filter(is_in_dates(self.partition_by, dates))

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Read the given data files, named relative to the table path."""
        if not file_names:
            return self.read(dates=[])
        paths = (escape_glob(f"{self.path}/{name}") for name in sorted(file_names))
        return (
            self._reader.option("basePath", self.path)
            .parquet(*paths)
            .selectExpr(*self.schema)
        )

    def read_located(self, *columns: str) -> DataFrame:
        """Read the given columns along with each row's source `file` and `file_size`."""
        file_expr = "substring_index(_metadata.file_path, '/', -2) AS file"
        return self._reader.parquet(self.path).selectExpr(
            *columns, file_expr, "_metadata.file_size"
        )

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream files from the table directory recursively. See `create_file_stream_reader`."""
        return (
            create_file_stream_reader(self.spark, max_files)
            .schema(to_ddl(self.schema))
            .parquet(self.path)
        )

    def dates_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct partition dates in `df`, at most one per calendar day."""
        dates_df = (
            self._with_date(df).selectExpr(f"date({self.partition_by})").distinct()
        )
        return {day for (day,) in dates_df.collect()}

    def dates(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        partition_dirs = self._files.matching(self._folder_of("*"))
        return sorted(map(date_in, partition_dirs))

    def folder_name(self, day: date | str) -> str:
        return f"{self.partition_by}={day}"

    def file_count(self, day: date) -> int:
        return self._files.count_matching(f"{self._folder_of(day)}/*.parquet")

    def file_names(self, day: date) -> list[str]:
        """List a partition's files, ordered by the index of the task that wrote them."""
        paths = self._files.matching(f"{self._folder_of(day)}/part-*.parquet")
        names = sorted(
            (p.rsplit("/", 1)[-1] for p in paths), key=lambda n: int(n.split("-")[1])
        )
        return [f"{self.folder_name(day)}/{name}" for name in names]

    def total_bytes(self, day: date) -> int:
        return self._files.total_bytes(self._folder_of(day))

    def overwrite(self, df: DataFrame, file_count: int | None = None) -> None:
        """Overwrite the whole table.

        `file_count` is 1 for one file per partition, or the number of ranges of a clustered table.
        """
        self._write(self._arrange(df, file_count), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table. Use a `Journal` for exactly-once writes."""
        self._write(self._arrange(df), "append")

    def append_as_read(self, df: DataFrame) -> None:
        """Append without a shuffle, for data whose source files already have a suitable layout."""
        replace(self, layout=Layout.AS_READ).append(df)

    def append_files(self, day: date, dfs: Sequence[DataFrame]) -> None:
        """Append one file per DataFrame to a partition, without a shuffle or a sort."""
        coalesced_dfs = (
            df.select(*self.schema).drop(self.partition_by).coalesce(1) for df in dfs
        )
        partition_table = replace(self, path=self._folder_of(day), partition_by=None)
        with temporary_settings(self.spark, _DISABLE_UNION_OUTPUT_PARTITIONING):
            partition_table._write(reduce(DataFrame.union, coalesced_dfs), "append")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(self._arrange(df), "overwrite", partitions="dynamic")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. Fails if a column is missing."""
        casts = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.schema.items()
        )
        return self._with_date(df).selectExpr(*casts)

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def _files(self) -> Files:
        return Files(self.spark, self.path)

    @property
    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.schema))

    def _folder_of(self, day: date | str) -> str:
        return f"{self.path}/{self.folder_name(day)}"

    def _with_date(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.partition_by, utc_date(self.date_of))
            if self.date_of
            else df
        )

    def _arrange(self, df: DataFrame, file_count: int | None = None) -> DataFrame:
        df = self.conform(df)
        sort_columns = [*self._partition_columns, *self.sort_by]
        if file_count == 1:
            df = df.repartition(*self._partition_columns)
        elif self.layout is Layout.CLUSTERED:
            # Break ties by input partition id so that even heavily skewed keys are split.
            range_keys = [*sort_columns, F.spark_partition_id()]
            df = df.repartitionByRange(
                *([file_count] if file_count else []), *range_keys
            )
        elif self.layout is Layout.BALANCED and _is_adaptive(df):
            df = self._rebalance(df)
        return df.sortWithinPartitions(*sort_columns) if self.sort_by else df

    def _rebalance(self, df: DataFrame) -> DataFrame:
        if self.date_of not in self.sort_by:
            return df.hint("rebalance", *self._partition_columns)
        # Limit each file to a six-hour bucket so that timestamp filters can skip most files.
        bucketed_df = df.withColumn("quarter", period_number(self.date_of, DAY / 4))
        return bucketed_df.hint("rebalance", "quarter").drop("quarter")

    def _write(self, df: DataFrame, mode: str, partitions: str = "static") -> None:
        writer = df.write.mode(mode).options(
            partitionOverwriteMode=partitions, **self.options
        )
        with temporary_settings(df.sparkSession, _MICROSECOND_TIMESTAMPS):
            writer.partitionBy(self._partition_columns).parquet(self.path)


def date_in(path: str) -> date:
    """Parse the partition date from the path of a partition directory or one of its files."""
    partition_dir = next(part for part in reversed(path.split("/")) if "=" in part)
    return date.fromisoformat(partition_dir.split("=")[1])


def _is_adaptive(df: DataFrame) -> bool:
    """Return whether AQE is enabled. Without it, a rebalance sends each date to a single task."""
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
