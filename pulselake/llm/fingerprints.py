"""Bottom-k fingerprints of documents, with built-in functions only.

A sketch is the ascending list of the `size` smallest distinct hashes of a text's word shingles: a
uniform sample of them that is drawn alike for every text. Sketches of the same size can be merged
and compared. The estimates are exact while sketches are not full, and otherwise have a standard
error of about `0.5 / sqrt(size)` for resemblance and `1 / sqrt(size)`, relatively, for counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.frames import WORD, bind_once, text_or_empty, with_struct_fields

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_PART_SHINGLES = 4096
_MAX_HASH = 2**63 - 1


def fingerprint_documents(
    documents: DataFrame, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the `sketch` of `text`, the same as a `fingerprint` string, and `n_shingles`, estimated.

    Works row by row, without a shuffle. A null, empty or blank text has an empty sketch. Equal
    texts, so repeated rows too, have equal fingerprints, and a text of any length counts whole.
    Columns of these three names are replaced, and an empty table stays empty.
    """

    def fields(hashes: Column) -> Column:
        return F.struct(
            hashes.alias("sketch"),
            sketch_to_hex(hashes).alias("fingerprint"),
            estimate_cardinality(hashes, size).alias("n_shingles"),
        )

    return with_struct_fields(
        documents, bind_once(sketch(text_or_empty(), size, shingle_words), fields)
    )


def merge_sketches_by_key(
    parts: DataFrame, key: str, size: int = SKETCH_SIZE
) -> DataFrame:
    """One `sketch` for all parts with the same key, such as a book's pages or a site's documents.

    Each task passes on at most `size` hashes of a key, so one key may hold any share of the parts.
    Null is a key like any other, and a null sketch counts as empty.
    """
    hashes = parts.select(
        F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    order = Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    ranked = hashes.distinct().withColumn("rank", F.row_number().over(order))
    smallest = ranked.filter(F.col("rank") <= size).groupBy("key")
    return smallest.agg(F.sort_array(F.collect_list("hash"))).toDF(key, "sketch")


def sketch(
    text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a non-null text, built part by part so that long texts need no long sort.

    Words are lower-cased and lie between ASCII white space. A text with fewer words than a shingle
    is one shingle.
    """

    def of_words(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def add_part(so_far: Column, first: Column) -> Column:
            starts = F.sequence(first, F.least(first + _PART_SHINGLES - 1, last))
            hashes = F.transform(
                starts, lambda at: F.xxhash64(F.slice(words, at, shingle_words))
            )
            return merge(so_far, hashes, size)

        parts = F.sequence(F.lit(1), last, F.lit(_PART_SHINGLES))
        empty = F.array().cast("array<long>")
        return F.when(F.size(words) > 0, F.aggregate(parts, empty, add_part)).otherwise(
            empty
        )

    return bind_once(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), of_words)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sets of shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def estimate_jaccard(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated Jaccard similarity; 1 for two empty sketches."""
    sample = merge(a, b, size)
    shared = F.array_intersect(F.array_intersect(a, b), sample)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        F.size(shared) / F.size(sample)
    )


def estimate_containment(
    part: Column, whole: Column, size: int = SKETCH_SIZE
) -> Column:
    """The estimated share of the shingles of `part` that `whole` has; 1 for an empty part.

    It is null if `whole` is so much larger that its sketch ends before that of `part` begins.
    """
    known_up_to = F.coalesce(F.get(whole, size - 1), F.lit(_MAX_HASH))
    sample = bind_once(
        known_up_to, lambda limit: F.filter(part, lambda value: value <= limit)
    )
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(sample))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_cardinality(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, from how densely the smallest hashes lie."""
    covered = (F.get(hashes, size - 1).cast("decimal(20)") + _MAX_HASH + 2) / F.lit(
        2.0**64
    )
    return F.coalesce((size - 1) / covered, F.size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 16 lower-case hexadecimal digits per hash."""
    digits = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))
