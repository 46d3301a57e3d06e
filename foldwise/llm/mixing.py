"""Mix sources to target weights by allocating fixed-size blocks of words.

Each source's documents are hash-partitioned with a seed into shards of roughly equal size, so a larger source
simply has more shards. Blocks are allocated to sources in proportion to their targets, then to each source's
shards in proportion to their word counts. A shard's documents, in seeded order, form a circular sequence of
words, and its quota is read as consecutive blocks from a seeded start block. As a result, no word in a shard is
repeated until all have been sampled, and at most two of its documents are split. If a shard's last block would
exceed the epoch limit, the excess is redistributed to the source's other shards. Every step is a DataFrame operation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from foldwise.functions.columns import index_to_level, recode
from foldwise.functions.randomness import Seed, shuffle_key
from foldwise.llm.apportionment import allocate_with_caps, sainte_lague
from foldwise.llm.batches import word_count
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_row_number
from foldwise.storage import store

# Adds a ``weight`` column to a table with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_OUTPUT_COLUMNS = (
    "size",
    "shard",
    "source_size",
    "target",
    "quota",
    "spans",
    "taken",
    "copies",
)


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, using ``default`` for unlisted and null sources."""
    float_weights = {name: float(weight) for name, weight in weights.items()}
    return lambda sources: sources.withColumn(
        "weight", recode("source", float_weights, float(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_df = with_row_number(sources, [asc_nulls_last("source")], "place")
        return numbered_df.withColumn(
            "weight",
            index_to_level(col("place") % len(weights), list(map(float, weights))),
        )

    return assign_weights


def plan_source_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 16,
    shard_documents: int = 128,
    seed: Seed = 0,
) -> DataFrame:
    """Plan a mix of ``volume`` times the corpus word count from ``doc_id, text, source``. Keep all rows and add:

    - ``size``, the word count, and the source's ``source_size`` and ``target``. Targets are proportional to the
      weights but capped at ``max_epochs`` times the source's size; the excess is redistributed to other sources.
    - ``shard``, numbered within the source, and that shard's ``quota`` of blocks.
    - ``spans``, the word ranges sampled from the document, their total length ``taken``, and ``copies``, which
      rounds that total to whole documents.

    Each source meets its target up to rounding to blocks of ``block_words``; small blocks cost no more to compute
    than large ones. Null is treated as a separate source. Nothing is sampled from a null or empty text, and empty
    input gives empty output. Duplicate rows and rows with duplicate or null ids are treated as separate documents.
    The result does not depend on the input partitioning.
    """
    if volume < 0 or min(max_epochs, block_words, shard_documents) < 1:
        raise ValueError(
            "The volume cannot be negative, and epochs, block size and shard size start at 1."
        )
    keyed_df = docs.drop(*_OUTPUT_COLUMNS, "__ring", "__shards", "__words").withColumn(
        "__source", _source_key()
    )
    shard_counts = store(
        keyed_df.groupBy("__source").agg(
            ceil(count("*") / shard_documents).alias("__shards")
        )
    )
    sharded_df = (
        join_lookup(keyed_df, shard_counts, "__source")
        .withColumns({"size": word_count(), "__tie": xxhash64("text")})
        .withColumn(
            "shard", pmod(shuffle_key(["doc_id", "__tie"], f"{seed}/shard"), "__shards")
        )
    )
    shard_sizes = store(
        sharded_df.groupBy("source", "__source", "shard").agg(
            F.sum("size").alias("__ring")
        )
    )
    sources, target_words = _compute_source_targets(
        shard_sizes, weight_fn, volume, max_epochs
    )
    quotas = _cap_quotas_by_epochs(
        _allocate_shard_quotas(shard_sizes, sources, round(target_words / block_words)),
        block_words,
        max_epochs,
    )

    shard_window = Window.partitionBy("__source", "shard").orderBy(
        shuffle_key("doc_id", f"{seed}/order"), "__tie"
    )
    first_block = pmod(
        shuffle_key(["__source", "shard"], f"{seed}/block"),
        expr(f"__ring div {block_words}") + 1,
    )
    offset_columns = {
        "__at": F.sum("size").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - col("size"),
        "__from": first_block * block_words,
        "__to": first_block * block_words + col("__words"),
    }
    return (
        sharded_df.join(quotas, ["__source", "shard"])
        .withColumns(offset_columns)
        .withColumn("spans", _selected_word_spans(max_epochs))
        .withColumn(
            "taken",
            aggregate(
                "spans",
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        )
        .withColumn(
            "copies", zeroifnull(F.round(try_divide("taken", "size"))).cast("int")
        )
        .drop("__source", "__shards", "__tie", "__ring", "__words", *offset_columns)
    )


def repeat_documents(mix_plan: DataFrame) -> DataFrame:
    """Expand a plan from :func:`plan_source_mix` into ``copies`` rows per document, numbered by ``epoch``."""
    return mix_plan.filter(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source``, so that the join and the window on it share one shuffle."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_source_targets(
    shard_sizes: DataFrame, weight_fn: WeightFunction, volume: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size and target word count, and the sum of the targets."""
    sources = weight_fn(
        shard_sizes.groupBy("source", "__source").agg(
            F.sum("__ring").alias("source_size")
        )
    )
    size = col("source_size")
    weight = zeroifnull("weight")
    corpus_words, usable_words, min_weight = sources.agg(
        F.sum(size), F.sum(when(weight > 0, size)), F.min(weight)
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("A source's weight cannot be negative.")
    target_words = min(volume * (corpus_words or 0), max_epochs * (usable_words or 0))
    target = allocate_with_caps(sources, target_words, weight, size * max_epochs)
    return (
        sources.select("__source", "source_size", target.alias("target")),
        target_words,
    )


def _allocate_shard_quotas(
    shard_sizes: DataFrame, sources: DataFrame, total_blocks: int
) -> DataFrame:
    """Return one row per shard with its source's size and target and its ``quota`` of ``total_blocks``."""
    source_allocations = sainte_lague(
        sources.filter("target > 0").selectExpr(
            "0 house", f"{total_blocks}L house_size", "__source party", "target votes"
        )
    )
    shard_weights = shard_sizes.filter("__ring > 0").selectExpr(
        "__source house", "shard party", "__ring votes"
    )
    source_quotas = source_allocations.selectExpr("party house", "seats house_size")
    shard_allocations = sainte_lague(
        join_lookup(shard_weights, source_quotas, "house", "inner")
    )
    quotas = shard_allocations.selectExpr(
        "house __source", "party shard", "seats quota"
    )
    shards_with_targets = join_lookup(shard_sizes.drop("source"), sources, "__source")
    return store(
        shards_with_targets.join(quotas, ["__source", "shard"], "left").fillna(
            {"quota": 0}
        )
    )


def _cap_quotas_by_epochs(
    quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Add ``__words``: a shard's quota in words, capped at ``max_epochs``, plus its share of other shards' excess.

    The excess is allocated in proportion to each shard's spare capacity, which Sainte-Laguë never exceeds.
    """
    requested_words = col("quota") * block_words
    max_words = col("__ring") * max_epochs
    capped_df = quotas.withColumn("__words", least(requested_words, max_words))
    spare_capacity = max_words - col("__words")
    reallocatable_words = least(
        F.sum(requested_words - col("__words")), F.sum(spare_capacity)
    ).alias("house_size")
    source_excess = (
        capped_df.groupBy(col("__source").alias("house"))
        .agg(reallocatable_words)
        .filter("house_size > 0")
    )
    if source_excess.isEmpty():
        return capped_df
    shard_weights = (
        capped_df.select("__source", "shard", spare_capacity)
        .toDF("house", "party", "votes")
        .filter("votes > 0")
    )
    reallocated_df = sainte_lague(
        join_lookup(shard_weights, source_excess, "house", "inner")
    ).selectExpr("house __source", "party shard", "seats")
    joined_df = capped_df.join(reallocated_df, ["__source", "shard"], "left")
    return store(
        joined_df.withColumn("__words", col("__words") + zeroifnull("seats")).drop(
            "seats"
        )
    )


def _selected_word_spans(max_epochs: int) -> Column:
    """Return the document's word ranges that overlap its shard's selected range, at most one per pass over the shard."""

    def clamp_to_document(bound_col: str, pass_index: int) -> Column:
        return least(
            greatest(col(bound_col) - col("__at") - pass_index * col("__ring"), lit(0)),
            "size",
        )

    # A range that starts mid-shard wraps around, so it can overlap max_epochs + 1 passes.
    candidate_spans = [
        struct(
            clamp_to_document("__from", pass_index).alias("start"),
            clamp_to_document("__to", pass_index).alias("end"),
        )
        for pass_index in range(max_epochs + 1)
    ]
    return F.filter(array(*candidate_spans), lambda span: span.end > span.start)
