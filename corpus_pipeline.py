"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the input schema, updating `n_chars` where the text changed. Extra columns and
nulls in other columns pass through, and empty input produces empty output. Texts are never
truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.fragments import resolve_tokenizer_path
from pulselake.llm.frames import has_words, read_documents
from pulselake.llm.language import identify_languages, train_language_model
from pulselake.llm.line_templates import drop_recurring_lines
from pulselake.llm.near_duplicates import drop_near_duplicates
from pulselake.llm.packing import assemble_sequences, pack_pieces
from pulselake.llm.queries import PACKING_TOKENIZER
from pulselake.llm.steps import stored
from pulselake.llm.substrings import remove_repeated_passages
from pulselake.llm.token_pieces import split_into_pieces
from pulselake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the labelled rows.

    Null texts, empty texts and texts without letters are always dropped. A null `lang` only
    excludes a row from training; if no row is labelled, every text containing a letter is kept.
    Duplicate rows get the same result.
    """
    classified = identify_languages(
        _pack_passthrough_columns(docs), train_language_model(docs)
    )
    return _restore_passthrough_columns(
        classified.filter(~F.col("rejected")), is_changed=F.lit(False)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that contained only boilerplate.

    Each line template is kept in its first document. Otherwise a heavily duplicated text would be
    removed from every copy before the next stage could keep one. Null, empty and duplicate rows
    pass through.
    """
    cleaned = drop_recurring_lines(_pack_passthrough_columns(docs), keep_first=True)
    return _restore_passthrough_columns(cleaned, is_changed=F.size("dropped") > 0)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near and exact duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur under a smaller id, dropping documents left empty.

    Null texts, empty texts and null ids pass through. Rows sharing an id do not match each other.
    """
    cleaned = remove_repeated_passages(_pack_passthrough_columns(docs))
    return _restore_passthrough_columns(cleaned, is_changed=F.col("n_removed") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    A null or empty text yields a single end token. Duplicate rows are each packed separately.
    """
    texts = docs.select("doc_id", "text")
    return pack_pieces(
        split_into_pieces(texts, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Turn the documents of a data folder into packed training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct so operators cannot overwrite it."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", passthrough.alias("original"))


def _restore_passthrough_columns(cleaned: DataFrame, is_changed: Column) -> DataFrame:
    """Restore the original columns with the cleaned text, dropping changed rows with no words."""
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in cleaned.schema["original"].dataType.names:
        length = F.when(is_changed, F.char_length("text")).otherwise(
            F.col("original.n_chars")
        )
        row = row.withField("n_chars", length)
    return (
        cleaned.filter(has_words() | ~is_changed)
        .select(row.alias("row"))
        .select("row.*")
    )


if __name__ == "__main__":
    main()
