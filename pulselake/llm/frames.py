"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def has_words() -> Column:
    return text_or_empty().rlike(WORD)


def text_key() -> Column:
    """Return a hash of `text` that distinguishes documents with a duplicate or null `doc_id`."""
    return F.xxhash64(text_or_empty())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_work{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct goes through `explode` so that a downstream filter cannot re-evaluate it.
    """
    return explode_structs(df, F.array(struct))


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode an array of structs into rows, adding their fields as in `with_struct_fields`."""
    temp_name = temp_column_name(df)
    exploded = df.withColumn(temp_name, F.explode(structs))
    fields = {
        field: F.col(temp_name)[field]
        for field in exploded.schema[temp_name].dataType.names
    }
    return exploded.withColumns(fields).drop(temp_name)


def join_findings(documents: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Left join the array `column` on `doc_id` and `text_key`, defaulting to an empty array.

    `findings` is never broadcast: it grows with the corpus, and its file size understates the
    in-memory size of its arrays. A shuffle hash join also avoids sorting the documents.
    """
    temp_name = temp_column_name(documents)
    finding = F.col(temp_name)
    condition = F.col("doc_id").eqNullSafe(finding["doc_id"]) & (
        text_key() == finding["text_key"]
    )
    finding_structs = findings.select(F.struct("*").alias(temp_name)).hint(
        "shuffle_hash"
    )
    joined = documents.join(finding_structs, condition, "left")
    return joined.withColumn(column, F.coalesce(finding[column], F.array())).drop(
        temp_name
    )
