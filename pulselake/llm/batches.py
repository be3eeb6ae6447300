"""Helpers for running NumPy code on a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.llm.arrays import slices_by_size

# Intermediate arrays use tens of bytes of memory per byte of input text.
BATCH_BYTES = 2 << 20


def slice_texts(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to `limit` bytes. An oversized text gets its own slice."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds at most `limit` bytes of `text`, or a single row."""
    for batch in batches:
        for chunk in slice_texts(batch["text"], limit):
            yield batch[chunk]


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `texts` as an Arrow UDF. It must return one value per non-null text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_texts(batch):
                yield func(batch[chunk])
            # Release explicitly: Arrow pools freed memory, and workers are reused across tasks.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(texts)
