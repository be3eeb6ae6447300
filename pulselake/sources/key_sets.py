"""Filter rows by a large set of keys without shuffling the entire input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.sources.files import Files
from pulselake.sources.scratch import (
    MAX_BROADCAST_BYTES,
    materialize_at,
    new_scratch_path,
)

_BLOOM_WORDS = 1 << 20


class KeySet:
    """A set of join keys from the first column of `rows`, materialized at an unused path.

    Small sets are broadcast directly. Large sets broadcast a bounded-size Bloom filter to prefilter
    rows before an exact join. More keys raise the false positive rate but never change the result.
    """

    def __init__(self, rows: DataFrame, path: str) -> None:
        self.rows = materialize_at(rows, f"{path}/keys")
        self._key = rows.columns[0]
        self._keys = self.rows.select(self._key)
        self._is_exact = (
            Files(rows.sparkSession, path).total_bytes(path) <= MAX_BROADCAST_BYTES
        )
        if self._is_exact:
            self._filter = self._keys.toDF("_key")
            self._passes = F.col(self._key) == F.col("_key")
            return
        # The low bits of a key's hash select a 64-bit word; the high bits select three bits in it.
        hash_sql = f"xxhash64({self._key})"
        word_index = F.expr(f"{hash_sql} & {_BLOOM_WORDS - 1}")
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in (40, 46, 52)
            )
        )
        bloom_df = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._filter = materialize_at(bloom_df, f"{path}/filter")
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key may be in the set, without a shuffle.

        False positives are possible, but rows with the same key are kept or dropped together.
        """
        return rows.join(self._filter.hint("broadcast"), self._passes, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are not `candidates`, without a shuffle."""
        return rows.join(self._filter.hint("broadcast"), self._passes, "left_anti")

    def members(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        candidates_df = self.candidates(rows)
        return (
            candidates_df
            if self._is_exact
            else candidates_df.join(self._keys, self._key, "left_semi")
        )

    def false_candidates(self, rows: DataFrame) -> DataFrame:
        """Return the Bloom filter's false positives: `candidates` that are not `members`."""
        if self._is_exact:
            return rows.limit(0)
        return self.candidates(rows).join(self._keys, self._key, "left_anti")


def key_set(rows: DataFrame, label: str) -> KeySet:
    """Create a `KeySet` in the cluster's shared scratch directory."""
    return KeySet(rows, new_scratch_path(rows.sparkSession, label))
