"""Saved corpus queries, each applying one operator to a full table in a data directory.

They return counts and digests instead of texts and token lists, so results are cheap to store and
compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.bpe import decode_ids, encode_texts
from pulselake.llm.fragments import resolve_tokenizer_path
from pulselake.llm.frames import WHITE_SPACE, read_documents, text_or_empty
from pulselake.llm.language import identify_languages, train_language_model
from pulselake.llm.license_texts import KEY_PHRASES
from pulselake.llm.licenses import scan_licenses
from pulselake.llm.line_templates import drop_recurring_lines
from pulselake.llm.near_duplicates import group_near_duplicates
from pulselake.llm.neighbours import nearest_neighbours
from pulselake.llm.ngram_scoring import score_documents
from pulselake.llm.packing import pack_pieces
from pulselake.llm.substrings import remove_repeated_passages
from pulselake.llm.token_pieces import split_into_pieces

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    # to_json writes the ids straight into one string; array_join would first build a string per id.
    joined_ids = F.btrim(F.to_json("ids"), F.lit("[]"))
    return decode_ids(
        encode_texts(read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions, license labels and maximum coverage."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    matches = F.col("licenses")
    phrase_matches = F.filter(
        matches, lambda span: span["template"].isin([p.name for p in KEY_PHRASES])
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose templates recur across the corpus."""
    return drop_recurring_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier ones, and hash the rest."""
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), WHITE_SPACE, " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log10 probability, holding out one seventh from training."""
    return score_documents(read_documents(spark, data_dir), ~_in_fold(2, of=7)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and placement in a 2,048-token sequence."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
