"""Hash the word n-grams of a batch of texts into 64-bit keys."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, xxhash64

from foldwise.llm.batches import offsets_to_segment_ids, split_words, text_slices

# Sentinel hash values for the begin-of-text and end-of-text tokens.
_BEGIN, _END = 1, 2


class NGrams(NamedTuple):
    """N-gram keys for a batch of tokenized texts, each padded with a begin and an end token.

    ``keys[n][i]`` identifies the n-gram that ends at token ``i``, and is valid only if ``position[i] >= n - 1``.
    ``keys[0]`` is the key of the empty n-gram. It seeds all other keys, so every key is language-specific.
    """

    keys: list[np.ndarray]
    text: np.ndarray
    position: np.ndarray


def language_key() -> Column:
    """Return the key of the empty n-gram for the row's ``lang``. Null is treated as a separate language."""
    return xxhash64(col("lang").cast("string"), isnull("lang"))


def iter_ngram_slices(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[pa.RecordBatch, NGrams]]:
    """Yield size-bounded slices of batches with ``text`` and ``language``, each with its n-grams up to ``order``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice], _build_ngrams(
                batch["text"][row_slice], batch["language"][row_slice].to_numpy(), order
            )


def _build_ngrams(texts: pa.Array, language_keys: np.ndarray, order: int) -> NGrams:
    word_ids, word_offsets, vocabulary = split_words(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    offsets = word_offsets + 2 * np.arange(len(word_offsets))
    tokens = np.empty(offsets[-1], np.uint64)
    tokens[offsets[:-1]], tokens[offsets[1:] - 1] = _BEGIN, _END
    tokens[np.arange(len(word_ids)) + 2 * offsets_to_segment_ids(word_offsets) + 1] = (
        word_hashes[word_ids]
    )

    text_idx = offsets_to_segment_ids(offsets)
    keys = [language_keys[text_idx]]
    for lag in range(order):
        keys.append(_extend_hash(keys[-1], np.roll(tokens, lag)))
    return NGrams(keys, text_idx, np.arange(len(tokens)) - offsets[text_idx])


def _extend_hash(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Mix one more token into each key, using the SplitMix64 multipliers."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + tokens
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)
