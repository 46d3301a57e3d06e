"""Helpers for running vectorized code over Arrow batches of text, in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: str = "text") -> Column:
    return regexp_count(sanitize_text(column), lit(WORD_PATTERN)).cast("long")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the words, so each distinct word is processed only once."""
    chunks, counts = [], [np.zeros(0, np.int64)]
    for rows in text_slices(texts):
        tokens = pc.ascii_split_whitespace(texts[rows])
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        chunks.append(tokens.values.filter(is_word))
        counts.append(segment_sums(is_word, tokens.offsets.to_numpy()))
    encoded = pa.chunked_array(chunks, texts.type).dictionary_encode().combine_chunks()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
        encoded.dictionary,
    )


def annotate(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Sequence]],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of texts. Does not shuffle."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(texts[rows]), schema=arrow_schema)
            for rows in text_slices(texts, slice_bytes)
        ]
        _release_memory()
        return pa.concat_batches(batches).to_struct_array()

    # Wrapping the UDF in a generator blocks filter pushdown, which would evaluate the UDF more than once.
    fields = inline(array(annotate_udf("__text")))
    return (
        df.withColumn("__text", sanitize_text(column))
        .drop(*struct.names)
        .select("*", fields)
        .drop("__text")
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Sequence]]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
            _release_memory()

    return df.mapInArrow(transform_partition, struct)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise retain through later stages."""
    pa.default_memory_pool().release_unused()
