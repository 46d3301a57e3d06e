"""Train interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language.

With adjusted counts ``a``, three discounts ``D`` per order, and ``h'`` for the context ``h`` without its first word,

    P(w | h) = (a(hw) - D(a(hw))) / a(h*) + backoff(h) * P(w | h'),   backoff(h) = sum of D(a(h*)) / a(h*)

and the lowest order is interpolated with the uniform distribution over the vocabulary plus one unknown word.
In log space the recursion telescopes, so a text's score is the sum of one weight per n-gram occurrence. The
weight is the n-gram's log ratio over its backoff estimate, plus its own log backoff as a context. Unseen n-grams
have zero weight, so each n-gram can be looked up independently, regardless of how the model is partitioned.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    octet_length,
    sha2,
    try_divide,
    when,
    zeroifnull,
)

from foldwise.functions.randomness import Seed, shuffle_key
from foldwise.llm.batches import map_batches, sanitize_text
from foldwise.llm.ngrams import language_key, iter_ngram_slices
from foldwise.operators.joins import join_lookup, semi_join
from foldwise.operators.ordering import with_running_total
from foldwise.sources.tables import write_table
from foldwise.storage import (
    new_scratch_path,
    releasing_shuffles,
    removing_scratch_tables,
    store,
)

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_OCCURRENCES_SCHEMA = "key long, context long, suffix long, language long, count long"


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model. ``weights`` has one row per n-gram ``key``, with its ``weight`` and training ``count``."""

    weights: DataFrame
    order: int


def sample_documents(
    docs: DataFrame,
    eligible_df: DataFrame,
    max_bytes: int | None,
    seed: Seed = 0,
    skip_copies: bool = False,
    share: float | None = None,
) -> DataFrame:
    """Sample whole documents whose ``doc_id`` is in ``eligible_df``, per ``lang`` and in seeded random order.

    Sampling stops at ``max_bytes`` or at the fraction ``share`` of the language's eligible bytes; the last document
    may exceed the limit. Selection uses only ids, digests and sizes. With ``skip_copies``, the sample is
    deduplicated by text. If neither limit is set, all eligible rows are returned without sampling or deduplication.
    """
    if max_bytes is None and share is None:
        return semi_join(docs, eligible_df, "doc_id")
    size = zeroifnull(octet_length("text")) + 1
    digest = sha2(sanitize_text(), 256)
    sizes = semi_join(
        docs.select("doc_id", "lang", size.alias("size"), digest.alias("digest")),
        eligible_df,
        "doc_id",
    )
    if skip_copies:
        sizes = sizes.groupBy("lang", "digest", "size").agg(
            F.min("doc_id").alias("doc_id")
        )
    candidates = store(sizes.groupBy("doc_id", "lang").agg(F.sum("size").alias("size")))
    running_totals = with_running_total(
        candidates, "lang", [shuffle_key("doc_id", seed), "doc_id"], "size"
    )
    byte_limit = least(lit(max_bytes), col("total") * share)
    sampled_ids = store(
        running_totals.filter(col("before") < byte_limit)
        .select("doc_id", "lang")
        .hint("rebalance")
    )
    sample = join_lookup(
        docs, sampled_ids, ["doc_id", "lang"], "left_semi", nulls_match=True
    )
    return sample.dropDuplicates(["lang", "text"]) if skip_copies else sample


def train_language_model(
    train_df: DataFrame, order: int = 3, path: str | None = None
) -> LanguageModel:
    """Train one model per ``lang`` on the full ``text`` of all rows and write them to the new directory ``path``.

    Words are not normalised. Null and empty texts contribute only an end-of-text token, duplicate rows are counted
    each time, and an empty table gives an empty model. Counts and contexts are aggregated and joined back,
    so no single task has to hold the vocabulary or all continuations of a frequent word.
    """
    if order < 1:
        raise ValueError("The order of a language model is at least 1.")
    spark = train_df.sparkSession
    texts = train_df.select(
        sanitize_text().alias("text"), language_key().alias("language")
    )
    with removing_scratch_tables(spark), releasing_shuffles(spark):
        levels, contexts = _estimate_probabilities(texts, order)
        backoff = col("backoff") * when(col("n") == 1, col("uniform")).otherwise(1)
        context_weights = contexts.select(
            col("context").alias("key"), log(backoff).alias("weight"), "uses"
        )
        weights = (
            reduce(DataFrame.union, _log_ratios_over_backoff(levels), context_weights)
            .groupBy("key")
            .agg(F.sum("weight").alias("weight"), F.max("uses").alias("count"))
        )
        return LanguageModel(
            write_table(weights, path or new_scratch_path(spark, "language_model")),
            order,
        )


def _estimate_probabilities(
    texts: DataFrame, order: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return one n-gram table per order, and the table of contexts.

    Each n-gram has its discounted probability (``own``) and its context's ``backoff``. The wide count tables
    are deleted as soon as these narrower ones are stored.
    """
    store_in_outer_scope = partial(copy_context().run, store)
    with removing_scratch_tables(texts.sparkSession):
        ngrams = _with_discounts(_build_ngram_counts(store(texts), order))
        levels = []
        contexts = store_in_outer_scope(
            ngrams.groupBy("n", "context").agg(
                F.sum("adjusted").alias("total"),
                (F.sum("discount") / F.sum("adjusted")).alias("backoff"),
                (1 / (count("*") + 1)).alias("uniform"),
                F.sum("count").alias("uses"),
            )
        )
        discounted_prob = ((col("adjusted") - col("discount")) / col("total")).alias(
            "own"
        )
        for n in range(1, order + 1):
            level = join_lookup(
                ngrams.filter(col("n") == n),
                contexts.filter(col("n") == n).drop("n"),
                "context",
            )
            lower_order_col = "suffix" if n > 1 else col("uniform").alias("lower")
            levels.append(
                store_in_outer_scope(
                    level.select(
                        "key", discounted_prob, "backoff", "count", lower_order_col
                    )
                )
            )
    return levels, contexts


def _build_ngram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of every order ``n`` with their raw ``count`` and continuation count (``adjusted``).

    The continuation count is the number of distinct preceding words. Orders are processed from highest to lowest,
    so one aggregation yields both counts. Highest-order n-grams and those that start a text are never the suffix
    of another n-gram, so they keep their raw count.
    """
    levels: list[DataFrame] = []
    for n in range(order, 0, -1):
        rows = map_batches(
            texts, partial(_count_ngrams, n=n), _OCCURRENCES_SCHEMA
        ).withColumn("extends", lit(False))
        if levels:
            rows = rows.unionByName(
                levels[-1].selectExpr("suffix key", "true extends"),
                allowMissingColumns=True,
            )
        key_aggs = [
            F.max(name).alias(name) for name in ("context", "suffix", "language")
        ]
        adjusted = coalesce(nullifzero(count_if("extends")), F.sum("count")).alias(
            "adjusted"
        )
        level = rows.groupBy("key").agg(
            *key_aggs, F.sum("count").alias("count"), adjusted
        )
        levels.append(store(level).withColumn("n", lit(n)))
    return reduce(DataFrame.union, levels)


def _count_ngrams(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[dict]:
    for _, (keys, _, position) in iter_ngram_slices(batches, n):
        end_indices = np.flatnonzero(position >= max(1, n - 1))
        unique_keys, first_indices, counts = np.unique(
            keys[n][end_indices], return_index=True, return_counts=True
        )
        indices = end_indices[first_indices]
        key_columns = {
            "context": keys[n - 1][indices - 1],
            "suffix": keys[n - 1][indices],
            "language": keys[0][indices],
        }
        yield {"key": unique_keys, "count": counts, **key_columns}


def _with_discounts(ngrams: DataFrame) -> DataFrame:
    """Add ``discount``, estimated per language and order from the number of n-grams with adjusted counts of 1 to 4."""
    count_of_counts = {k: count_if(col("adjusted") == k) for k in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * scale * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in range(1, 4)
    }
    all_positive = reduce(lambda acc, k: acc & (estimates[k] > 0), estimates, lit(True))
    discounts = when(all_positive, array(*estimates.values())).otherwise(
        lit(list(_FALLBACK_DISCOUNTS))
    )
    discounts_df = store(
        ngrams.groupBy("language", "n").agg(discounts.alias("discounts"))
    )
    discount = element_at("discounts", least("adjusted", lit(3)).cast("int"))
    return join_lookup(ngrams, discounts_df, ["language", "n"]).withColumn(
        "discount", discount
    )


def _log_ratios_over_backoff(levels: list[DataFrame]) -> Iterator[DataFrame]:
    """Yield, for each order, the log ratio of each n-gram's probability to its backoff-only estimate."""
    discounted_prob = col("own")
    backoff_prob = col("backoff") * col("lower")
    prev_level = None
    for n, level in enumerate(levels, 1):
        level = (
            join_lookup(level, prev_level.selectExpr("key suffix", "p lower"), "suffix")
            if prev_level
            else level
        )
        level = level.select(
            "key",
            log1p(discounted_prob / backoff_prob).alias("gain"),
            "count",
            (discounted_prob + backoff_prob).alias("p"),
        )
        prev_level = store(level if n < len(levels) else level.drop("p"))
        yield prev_level.drop("p")
