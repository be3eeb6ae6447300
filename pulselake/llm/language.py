"""Train a language identification model on labelled documents and apply it to a corpus.

Spark collects a bounded sample, and the model is fitted on it in NumPy. Inference runs row by row,
without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import map_texts
from pulselake.llm.frames import bind_once, text_or_empty, with_struct_fields
from pulselake.llm.language_model import LanguageModel, TrainingConfig, fit_model
from pulselake.llm.steps import materialize_lookup
from pulselake.llm.words import LETTERS, split_words

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Split sampled words into chunks of at most 40 characters to also bound the sample size in bytes.
_SAMPLED_WORD = r"[A-Za-z\x{80}-\x{10FFFF}]{1,40}"


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a sample of the `text` and `lang` columns, bounded by `config`.

    Rows with no label or no letters are ignored, and duplicates count once. Sampling is based on
    text hashes, so the model is independent of partitioning. If there are no usable rows, the
    model has no languages.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    counts_df = materialize_lookup(
        valid_df.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes"
    )
    # Approximate each text's rank in a random ordering of its language, avoiding a sort.
    approx_rank = (F.xxhash64("text", F.lit(config.seed)) / 2.0**64 + 0.5) * F.col(
        "texts"
    )
    sampled_words = bind_once(
        F.regexp_extract_all("text", F.lit(_SAMPLED_WORD), 0),
        lambda words: F.filter(
            words,
            lambda _, i: i % F.ceil(F.size(words) / config.words_per_document) == 0,
        ),
    )
    sample = (
        valid_df.select("lang", "text")
        .join(counts_df, "lang")
        .filter(approx_rank <= config.max_documents)
        .select(
            approx_rank.alias("place"),
            "lang",
            F.array_join(sampled_words, " ").alias("words"),
        )
        .distinct()
        .orderBy("place", "lang", "words")
        .limit(config.max_documents)
        .collect()
    )
    return fit_model(
        [row.words for row in sample], [row.lang for row in sample], config
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, using only `text`.

    `lang_pred` is the most likely language, even for a rejected text, with ties broken by name.
    A text is rejected if its score is too low or too few of its subwords were seen in training.
    Texts that are null or have no letters get `und` with score 0 and are rejected. A model with no
    languages predicts `und` for all other texts too, but does not reject them.

    Every row is classified on its full text, including duplicates. Existing columns with the three
    output names are overwritten. Empty input produces empty output.
    """
    result_schema = "lang_pred string, score double, rejected boolean"
    texts = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        documents, map_texts(texts, partial(_predict_batch, model), result_schema)
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    find_letter = regex.compile(_LETTER).search
    has_letter = np.array([find_letter(text) is not None for text in texts.to_pylist()])
    predicted_ids, scores, is_rejected = (
        model.classify(split_words(texts, LETTERS))
        if model.languages
        else (0, 0.0, False)
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    columns = [
        labels.take(np.where(has_letter, predicted_ids, len(model.languages))),
        np.where(has_letter, scores, 0.0),
        is_rejected | ~has_letter,
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])
