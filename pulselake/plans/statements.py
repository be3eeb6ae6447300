"""Ad-hoc SQL. Parameters are bound by Spark and never interpolated into the SQL text.

Use `?` for positional parameters (a sequence) and `:name` for named parameters (a mapping).
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import as_utc
from pulselake.schemas import EVENTS, to_ddl
from pulselake.sources.table_versions import get_published_versions
from pulselake.sources.warehouse import Warehouse

Parameters = Sequence[Any] | Mapping[str, Any]


def execute(
    spark: SparkSession, statement: str, parameters: Parameters = ()
) -> DataFrame:
    """Execute a SQL statement. CREATE and INSERT run eagerly; queries are evaluated lazily.

    Naive datetimes are bound as UTC.
    """
    if isinstance(parameters, Mapping):
        return spark.sql(
            statement,
            {name: _normalize_parameter(value) for name, value in parameters.items()},
        )
    if not parameters:
        return spark.sql(statement)
    # Spark 4.1 binds a list of five or more arguments out of order; a USING clause avoids this.
    values = {f"value_{position}": value for position, value in enumerate(parameters)}
    placeholders = ", ".join(f":{name}" for name in values)
    return execute(
        spark,
        f"EXECUTE IMMEDIATE :text USING {placeholders}",
        {"text": statement, **values},
    )


def query_tables(
    warehouse: Warehouse, query: str, parameters: Parameters = ()
) -> DataFrame:
    """Run a query on the core tables, the published `events_v<n>` and `events_latest`."""
    for table in warehouse.core_tables:
        if table.exists():
            table.read().createOrReplaceTempView(table.name)
        else:
            warehouse.spark.catalog.dropTempView(table.name)
    for name, version in get_published_versions(warehouse).items():
        version.read().drop(version.partition_by).createOrReplaceTempView(name)
    return execute(warehouse.spark, query, parameters)


def create_events_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet table with the events schema in the catalog, for use with `execute`."""
    statement = f"CREATE TABLE IDENTIFIER(:name) ({to_ddl(EVENTS)}) USING parquet OPTIONS (path :path)"
    execute(spark, statement, {"name": name, "path": path})


def _normalize_parameter(value: Any) -> Any:
    return as_utc(value) if isinstance(value, datetime) else value
