"""Near-duplicate document detection using SimHash over word shingles (Charikar, 2002)."""

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    struct,
    to_json,
    zeroifnull,
)

from foldwise.llm.batches import annotate
from foldwise.llm.byte_index import find_near_duplicate_edges
from foldwise.llm.components import connected_components
from foldwise.operators.joins import join_lookup, join_lookup_salted
from foldwise.storage import store

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_REPEAT_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(shingle_size)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` of ``text`` and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. Sharing an id does not link rows, and a component with only null ids has a null id. Empty
    input gives empty output.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return _explode_repeats(clustered).select(
        col("document.doc_id").alias("doc_id"),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` component: the one with the smallest ``doc_id``.

    A row with a null id is kept only if its component has no non-null id. Rows with equal id and text are
    deduplicated to one. If they outnumber the average partition, they are deduplicated map-side before the shuffle.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A string key lets the join and the window share one shuffle; a struct key would be cast in between.
    keep_flags = store(
        clustered.selectExpr(
            "to_json(document) __document", "document = first kept", "repeats"
        )
    )
    non_text_columns = struct("*").dropFields("text")
    keyed = docs.withColumns(
        {"__document": to_json(_document_key()), "__rest": to_json(non_text_columns)}
    )

    n_rows, max_repeats = keep_flags.agg(
        zeroifnull(F.sum("repeats")), zeroifnull(F.max("repeats"))
    ).first()
    rows_per_partition = math.ceil(n_rows / n_partitions)
    if max_repeats <= rows_per_partition:
        return _select_retained_rows(keyed, keep_flags)
    # There are always fewer hot keys than partitions, so they are safe to broadcast.
    hot_keys = broadcast(keep_flags.filter(col("repeats") > rows_per_partition))
    return _select_retained_rows(
        keyed.join(hot_keys, "__document", "left_anti"), keep_flags
    ).union(_select_retained_rows(keyed, hot_keys))


def _select_retained_rows(keyed: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the first row of each document marked ``kept`` in ``keep_flags``."""
    return (
        keyed.join(keep_flags.filter("kept"), "__document", "left_semi")
        .withColumn(
            "__copy",
            row_number().over(Window.partitionBy("__document").orderBy("__rest")),
        )
        .filter("__copy = 1")
        .drop("__copy", "__document", "__rest")
    )


def _explode_repeats(clustered: DataFrame) -> DataFrame:
    """Emit each row ``repeats`` times. Exploding in two steps keeps the arrays small even for large counts."""
    last_index = col("repeats") - 1
    batches = clustered.withColumn(
        "run", explode(sequence(lit(0), last_index, lit(_REPEAT_BATCH_SIZE)))
    )
    return batches.withColumn(
        "row",
        explode(
            sequence("run", least(col("run") + _REPEAT_BATCH_SIZE - 1, last_index))
        ),
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return expr(
        "struct(isnull(doc_id) AS no_id, doc_id AS doc_id, xxhash64(text) AS digest)"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    return {
        "bits": [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    }


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row per distinct ``document`` key.

    ``repeats`` is its row count, ``bits`` its fingerprint and ``first`` the smallest key in its component.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    texts = docs.select(_document_key().alias("document"), "text")
    hashed = annotate(
        texts, partial(_compute_fingerprints, shingle_words=shingle_words), "bits long"
    )
    # Rows with equal id and text have no column to salt on, so pre-aggregate them before the first shuffle.
    hashed = store(hashed.groupBy("document", "bits").agg(count("*").alias("repeats")))
    # Deduplicate fingerprints, so that the search is unaffected by how many documents share one.
    fingerprints = store(
        hashed.groupBy("bits").agg(
            F.min("document").alias("first"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "bits")
    with_root = join_lookup(fingerprints, roots, "bits").withColumn(
        "root", coalesce("root", "bits")
    )
    representatives = store(
        with_root.groupBy("root").agg(
            F.min("first").alias("first"), count("*").alias("members")
        )
    )
    # Salt both joins against skew: one component may hold most fingerprints, and one fingerprint most documents.
    labelled = store(
        join_lookup_salted(
            with_root.drop("first"),
            representatives,
            "root",
            rows="members",
            salt="bits",
        )
    )
    return join_lookup_salted(
        hashed,
        labelled.select("bits", "first", "copies"),
        "bits",
        rows="copies",
        salt="document",
    )
