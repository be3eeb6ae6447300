"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's  THEY'RE\n\n  we'll 'd   a  b \x1c\x1f c\x85d\x00e",
    "naïve café 東京 🙂🙂 ٣٤ Ⅻ é",
    "<|endoftext|> a  <|endoftext|>b",
    "12345678901234567890 ... --- ???",
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def generate_words(seed: int, num_words: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random lowercase words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return [
        str(word_id).translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    ]


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns, all set to "mine", whose names may collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys(["_work0", "_WORK1", "a.b", *names], F.lit("mine"))
    )


def assert_extra_columns_preserved(df: DataFrame, *names: str) -> None:
    assert len(set(df.columns)) == len(df.columns)
    values = {
        row[name]
        for row in df.collect()
        for name in ["_work0", "_WORK1", "a.b", *names]
    }
    assert values == {"mine"}


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
