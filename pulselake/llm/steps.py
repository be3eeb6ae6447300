"""Running an operator as a series of steps, each stored in the cluster's shared folder.

A later step starts from the stored table, so a lost executor costs at most the running step, and
the executors' disks hold the shuffle files of one step at a time.
"""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate, ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pulselake.session import temporary_settings
from pulselake.sources.files import Files
from pulselake.sources.scratch import (
    create_lookup_table_at,
    materialize_at,
    new_scratch_path,
    shared_folder,
)

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A hot key is split even where an aggregate on the same key follows its join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)

Options = ParamSpec("Options")
Operator = Callable[Concatenate[DataFrame, Options], DataFrame]


def in_steps(operator: Operator[Options]) -> Operator[Options]:
    """Store an operator's result, and then remove the tables that it `stored` on the way."""

    @wraps(operator)
    def run(
        rows: DataFrame, /, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        shared = shared_folder(rows.sparkSession)
        with Files(rows.sparkSession, shared).work_folder(shared) as folder:
            outer = _work_folder.set(folder)
            try:
                result = operator(rows, *args, **kwargs)
            finally:
                _work_folder.reset(outer)
            return stored(result, operator.__name__.strip("_"))

    return run


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Finish a step: write its rows, release its shuffle files, and read the rows back."""
    with temporary_settings(rows.sparkSession, _STEP_SPARK_CONF):
        return materialize_at(rows, _new_step_path(rows.sparkSession, label))


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Like `stored`, and marked for broadcast only if the written files turn out to be small."""
    with temporary_settings(rows.sparkSession, _STEP_SPARK_CONF):
        return create_lookup_table_at(rows, _new_step_path(rows.sparkSession, label))


def _new_step_path(spark: SparkSession, label: str) -> str:
    folder = _work_folder.get()
    return (
        f"{folder}/{label}-{uuid4().hex}" if folder else new_scratch_path(spark, label)
    )
