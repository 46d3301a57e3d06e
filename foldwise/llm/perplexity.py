"""Perplexity scoring with an n-gram language model of any size, and per-language perplexity filtering.

The model is a hash-sharded table. Documents are read in size-bounded bundles, and each bundle sends one
lookup request row per shard with the keys it needs from that shard. Shards respond with partial sums per
document. Two size-bounded structures keep this join small without changing its result: the most frequent
n-grams, which would be hot join keys, are resolved map-side, and a Bloom filter drops most of the keys
that are not in the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    isnull,
    lit,
    nullifzero,
    pmod,
    sequence,
)

from foldwise.functions.randomness import uniform
from foldwise.llm.batches import (
    map_batches,
    lengths_to_offsets,
    segment_sums,
    text_slices,
    sanitize_text,
)
from foldwise.llm.kneser_ney import LanguageModel
from foldwise.llm.ngrams import NGrams, language_key, iter_ngram_slices
from foldwise.operators.joins import join_lookup, anti_join
from foldwise.operators.quantiles import exact_summary
from foldwise.storage import releasing_shuffles, store

# Approximate maximum number of n-grams per model shard. Each task loads one shard.
_SHARD_NGRAMS = 1 << 19
# The Bloom filter uses one to two bytes per n-gram, clamped to this range of 64-bit words (8 to 128 MiB).
_FEWEST_FILTER_WORDS = 1 << 20
_MOST_FILTER_WORDS = 1 << 24
# Each key sets four bits in one word, selected by the 6-bit fields of the key at these offsets.
_BLOOM_SHIFTS = (24, 30, 36, 42)
# Weights are summed in fixed point, so that summation order cannot change a score or break a tie.
_FIXED_POINT_UNIT = 2.0**-30
_BUNDLE_BYTES = 16 << 20
# A request holds ``keys`` and ``runs``, which are (document index in the bundle, key count) pairs.
# A response holds (document index, sum) pairs. One extra row per bundle passes its ``documents`` through.
_DOCUMENTS_FIELD = (
    "documents array<struct<doc_id long, lang string, tokens long, sum long>>"
)
_REQUEST_SCHEMA = f"bundle binary, shard int, keys binary, runs binary, n_requests int, {_DOCUMENTS_FIELD}"
_RESPONSE_SCHEMA = f"bundle binary, sums binary, n_requests int, {_DOCUMENTS_FIELD}"


@dataclass(frozen=True)
class _Weights:
    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_Weights":
        # Missing keys resolve to index -1, which selects the appended zero.
        return cls(pd.Index(keys), np.append(values, 0))


def score_perplexity(
    docs: DataFrame, model: LanguageModel, hot_ngrams: int = _SHARD_NGRAMS
) -> DataFrame:
    """Return ``n_words`` and the per-token ``perplexity`` for each ``doc_id, lang, text`` row.

    Tokens are the words plus the end-of-sequence marker. A null text is treated as empty and scored on that
    marker alone. The perplexity is null if the model has no training data for the row's language. Duplicate
    rows and rows with duplicate or null ids are scored independently, and empty input gives empty output.
    ``hot_ngrams`` affects only the execution plan, not the result.
    """
    spark = docs.sparkSession
    weights = model.weights.select(
        "key",
        F.round(col("weight") / _FIXED_POINT_UNIT).cast("long").alias("weight"),
        "count",
    )
    n_ngrams = weights.count()
    shards = max(2, math.ceil(n_ngrams / _SHARD_NGRAMS))
    # Key lookups cost about a quarter as much as reading the text. If that requires more tasks than
    # there are shards, replicate each shard and distribute the documents across its replicas.
    n_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        docs.rdd.getNumPartitions() // 4,
    )
    n_replicas = max(1, n_tasks // shards)

    hot = _get_most_frequent_ngrams(weights, hot_ngrams)
    bloom = _build_bloom_filter(weights, n_ngrams)
    build_requests = partial(
        _build_lookup_requests, order=model.order, shards=shards, hot=hot, bloom=bloom
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
        language_key().alias("language"),
    )
    requests = map_batches(texts, build_requests, _REQUEST_SCHEMA).withColumn(
        "copy", pmod(F.hash("bundle"), lit(n_replicas))
    )
    shard_rows = map_batches(
        weights.drop("count"),
        partial(_serialize_shards, shards=shards),
        "shard int, ngrams binary",
    )
    shard_rows = shard_rows.withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    copartitioned = (
        requests.unionByName(shard_rows, allowMissingColumns=True)
        .repartitionById(shards * n_replicas, col("shard") * n_replicas + col("copy"))
        .sortWithinPartitions(isnull("ngrams"))
    )
    responses_by_bundle = map_batches(
        copartitioned, _serve_lookup_requests, _RESPONSE_SCHEMA
    ).groupBy("bundle")
    with releasing_shuffles(spark):
        scored = store(
            responses_by_bundle.applyInArrow(
                _sum_document_scores, "doc_id long, lang string, tokens long, sum long"
            )
        )
    # Every probability is below 1, so a sum of 0 means the language is not in the model.
    perplexity = exp(-nullifzero("sum") / col("tokens") * _FIXED_POINT_UNIT)
    return scored.select(
        "doc_id",
        "lang",
        (col("tokens") - 1).alias("n_words"),
        perplexity.alias("perplexity"),
    )


def threshold_by_language(
    scored: DataFrame, keep_quantile: float = 0.9, seen: DataFrame | None = None
) -> DataFrame:
    """Add a per-language ``threshold`` (the exact ``keep_quantile`` of ``perplexity``) and a ``kept`` flag.

    A row is kept unless it exceeds the threshold, so ties are treated alike and unscored rows are kept.
    Training documents have artificially low perplexity, so rows whose ``doc_id`` is in ``seen`` are excluded
    from the quantile. A language with no other rows has no threshold.
    """
    held_out = scored if seen is None else anti_join(scored, seen, "doc_id")
    thresholds = exact_summary(
        held_out, "lang", "perplexity", {"threshold": keep_quantile}
    ).select("lang", "threshold")
    with_threshold = join_lookup(
        scored.drop("threshold"), store(thresholds), "lang", nulls_match=True
    )
    return with_threshold.withColumn(
        "kept", coalesce(col("perplexity") <= col("threshold"), lit(True))
    )


def _get_most_frequent_ngrams(weights: DataFrame, limit: int) -> _Weights:
    """Return up to ``limit`` of the most frequent n-grams. A histogram gives the cutoff, to avoid sorting the model."""
    histogram = (
        weights.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(limit + 1)
    )
    remaining = limit
    for count, n_ngrams in histogram:
        if n_ngrams > remaining:
            tie_break = uniform("key", "hot") * n_ngrams < remaining
            weights = weights.where(
                (col("count") > count) | ((col("count") == count) & tie_break)
            )
            break
        remaining -= n_ngrams
    table = weights.toArrow()
    return _Weights.of(
        table["key"].to_numpy()[:limit], table["weight"].to_numpy()[:limit]
    )


def _build_bloom_filter(weights: DataFrame, n_ngrams: int) -> np.ndarray:
    n_words = min(
        max(1 << (n_ngrams // 8).bit_length(), _FEWEST_FILTER_WORDS), _MOST_FILTER_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    word_index = col("key").bitwiseAND(n_words - 1).alias("word")
    table = (
        weights.groupBy(word_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return words


def _may_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words, present = bloom[keys & len(bloom) - 1], 1
    for shift in _BLOOM_SHIFTS:
        present = present & words >> (keys >> shift & 63)
    return present.astype(bool)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    order: int,
    shards: int,
    hot: _Weights,
    bloom: np.ndarray,
) -> Iterator[dict]:
    """Yield a lookup request per bundle and shard, plus a row with each bundle's documents and map-side sums."""
    bundles = (
        batch[part]
        for batch in batches
        for part in text_slices(batch["text"], _BUNDLE_BYTES)
    )
    for bundle_index, docs in enumerate(bundles):
        parts, doc_offset = [], 0
        for texts, ngrams in iter_ngram_slices([docs], order):
            sums, cold_text_indices, cold_keys = _resolve_locally(
                ngrams, len(texts), hot, bloom
            )
            parts.append(
                (
                    np.bincount(ngrams.text) - 1,
                    sums,
                    cold_text_indices + doc_offset,
                    cold_keys,
                )
            )
            doc_offset += len(texts)
        token_counts, sums, doc_indices, keys = map(np.concatenate, zip(*parts))
        shard_doc_ids = keys % shards * len(docs) + doc_indices
        (target_shards, n_keys), (runs, run_lengths) = (
            np.unique(ids, return_counts=True) for ids in (keys % shards, shard_doc_ids)
        )
        n_runs = np.bincount(runs // len(docs))[target_shards]
        bundle_id = xxhash.xxh3_128_digest(
            np.concatenate(
                [[TaskContext.get().partitionId(), bundle_index], token_counts, sums]
            )
        )
        documents = pa.StructArray.from_arrays(
            [docs["doc_id"], docs["lang"], token_counts, sums],
            ["doc_id", "lang", "tokens", "sum"],
        )
        yield {
            "bundle": [bundle_id] * (len(target_shards) + 1),
            "shard": np.append(target_shards, int.from_bytes(bundle_id) % shards),
            "keys": _pack_longs(
                keys[np.argsort(shard_doc_ids)],
                lengths_to_offsets(np.append(n_keys, 0)),
            ),
            "runs": _pack_longs(
                np.column_stack([runs % len(docs), run_lengths]).ravel(),
                lengths_to_offsets(np.append(2 * n_runs, 0)),
            ),
            "n_requests": [len(target_shards)] * (len(target_shards) + 1),
            "documents": pa.ListArray.from_arrays(
                [0] * (len(target_shards) + 1) + [len(docs)], documents
            ),
        }


def _resolve_locally(
    ngrams: NGrams, n_texts: int, hot: _Weights, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text sums of hot n-gram weights, and the text indices and keys of cold n-grams that pass the filter."""
    sums = np.zeros(n_texts, np.int64)
    cold_text_indices = []
    cold_keys = []
    for n, keys in enumerate(ngrams.keys):
        # The start-of-sequence marker serves as context, but is not itself predicted from the empty context.
        is_valid = ngrams.position >= (n - 1 if n else 1)
        candidates = np.flatnonzero(is_valid & _may_contain(bloom, keys))
        hot_indices = hot.keys.get_indexer(keys[candidates])
        np.add.at(sums, ngrams.text[candidates], hot.values[hot_indices])
        cold_text_indices.append(ngrams.text[candidates[hot_indices < 0]])
        cold_keys.append(keys[candidates[hot_indices < 0]])
    return sums, np.concatenate(cold_text_indices), np.concatenate(cold_keys)


def _serialize_shards(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[dict]:
    """Yield one row of interleaved keys and weights per batch and shard."""
    for batch in batches:
        pairs = np.column_stack([batch["key"].to_numpy(), batch["weight"].to_numpy()])
        pairs = pairs[np.argsort(pairs[:, 0] % shards)]
        shard_ids, sizes = np.unique(pairs[:, 0] % shards, return_counts=True)
        yield {
            "shard": shard_ids,
            "ngrams": _pack_longs(pairs.ravel(), lengths_to_offsets(2 * sizes)),
        }


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Load the shard's n-grams, which sort first in the partition, then stream the lookup requests against them."""
    shard_chunks, shard = [], None
    for batch in batches:
        n_model_rows = len(batch) - batch["ngrams"].null_count
        shard_chunks.append(_unpack_longs(batch["ngrams"][:n_model_rows]))
        if len(requests := batch[n_model_rows:]):
            shard = shard or _Weights.of(
                *np.concatenate(shard_chunks).reshape(-1, 2).T.copy()
            )
            shard_chunks.clear()
            sums = list(
                map(
                    partial(_lookup_weight_sums, shard),
                    requests["keys"],
                    requests["runs"],
                )
            )
            yield {
                name: requests[name] for name in ("bundle", "n_requests", "documents")
            } | {"sums": sums}


def _lookup_weight_sums(
    shard: _Weights, keys: pa.BinaryScalar, runs: pa.BinaryScalar
) -> bytes:
    weights = shard.values[shard.keys.get_indexer(np.frombuffer(keys.as_py(), "<i8"))]
    doc_indices, run_lengths = np.frombuffer(runs.as_py(), "<i8").reshape(-1, 2).T
    return (
        np.column_stack(
            [doc_indices, segment_sums(weights, lengths_to_offsets(run_lengths))]
        )
        .astype("<i8")
        .tobytes()
    )


def _sum_document_scores(answers: pa.Table) -> pa.Table:
    """Aggregate a bundle's partial sums into one total per document."""
    if answers.num_rows != answers["n_requests"][0].as_py() + 1:
        raise RuntimeError(
            "A repeated task read other documents than before. Store them before scoring."
        )
    documents = pa.Table.from_struct_array(
        answers["documents"].combine_chunks().flatten()
    )
    sums = documents["sum"].to_numpy().copy()
    np.add.at(sums, *_unpack_longs(answers["sums"]).reshape(-1, 2).T)
    return documents.drop_columns("sum").append_column("sum", [sums])


def _pack_longs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments of longs into binary values, which Spark copies in bulk rather than element by element."""
    buffers = [
        None,
        pa.py_buffer(8 * offsets.astype(np.int64)),
        pa.py_buffer(values.astype("<i8")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_longs(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), "<i8")
