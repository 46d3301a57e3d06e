"""Exact BM25 ranking of a corpus for a table of queries.

The corpus is tokenised once into posting lists, split into segments with a bounded number of documents. A term
that occurs in every document therefore has one short list per segment, and no task processes more than one
segment at a time. Queries run in batches of bounded size. For each batch, the posting lists of its terms are
clustered into blocks with summaries (``posting_blocks``) and stored. Each segment then returns its top documents,
skipping blocks whose summary bound is too low to reach the top k, and Spark merges those few rows per query.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftleft,
    size,
    spark_partition_id,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.batches import (
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slices_by_size,
    split_words,
    sanitize_text,
)
from foldwise.llm.posting_blocks import (
    PostingBlocks,
    SegmentSearcher,
    Segment,
    cluster_posting_lists,
)
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import top_k_rows, with_running_total
from foldwise.operators.reshape import union_all
from foldwise.sources.tables import create_small_table, write_table
from foldwise.storage import (
    new_scratch_path,
    releasing_shuffles,
    removing_scratch_tables,
    store,
)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Maximum documents and text bytes per segment. A single-document segment may exceed the byte limit.
_SEGMENT_DOCUMENTS = 8192
_SEGMENT_BYTES = 16 << 20
# Maximum coordinates in a posting list's summaries. Other terms are bounded by their maximum impact.
_SUMMARY_TERMS = 64
# A segment's first row has the empty term and lists its documents. Binary columns are arrays of _COLUMN_DTYPES.
_POSTINGS_SCHEMA = "number int, term string, df int, docs binary, counts binary, doc_ids array<long>, lengths array<long>"
_BLOCKED_POSTINGS_SCHEMA = (
    "segment long, term int, docs binary, counts binary, coordinates binary, sizes binary, summaries binary,"
    " doc_ids array<long>, lengths array<long>"
)
_COLUMN_DTYPES = {
    "docs": "<u2",
    "counts": "<u4",
    "coordinates": "<u4",
    "sizes": "<u2",
    "summaries": "u1",
}
_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Integer BM25, so scores do not depend on summation order. ``k1`` is in tenths and ``b`` in percent."""

    n_documents: int
    n_terms: int
    k1: int
    b: int

    def weight(self, doc_freq: int) -> int:
        return math.floor(
            1000 * math.log((2 * self.n_documents + 2) / (2 * doc_freq + 1))
        )

    def impacts(
        self,
        weights: np.ndarray,
        term_freqs: np.ndarray,
        docs: np.ndarray,
        doc_lengths: Sequence[int],
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score, given the term's weight and frequency."""
        norms = np.array(
            [
                100 - self.b + self.b * length * self.n_documents // self.n_terms
                for length in doc_lengths
            ]
        )
        return weights * (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1 * norms[docs])
        )


def distinct_terms(column: str = "text") -> Column:
    """Return the distinct terms of a text column as an array."""
    lowercased = translate(sanitize_text(column), _UPPER_CASE, _UPPER_CASE.lower())
    return array_distinct(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0))


def build_postings(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Build an inverted index of the full ``text`` by ``doc_id`` in the new directory ``path``, without a shuffle.

    The index can be reused by any later :func:`search`. Null and empty texts have no terms and do not affect scores.
    Duplicate rows and rows with duplicate or null ids are treated as separate documents.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    segment_id = shiftleft(spark_partition_id().cast("long"), 32) + col("number")
    postings = (
        map_batches(texts, _build_inverted_index, _POSTINGS_SCHEMA)
        .withColumn("segment", segment_id)
        .drop("number")
    )
    return write_table(postings, path) if path else store(postings)


def merge_postings(indexes: Sequence[DataFrame]) -> DataFrame:
    """Merge several indexes from :func:`build_postings`, so that new documents can be indexed incrementally.

    Postings store only counts and weights are computed at search time, so results match those of indexing
    all documents at once. No data is rewritten: segments are only renumbered on read.
    """
    return union_all(
        postings.withColumn("segment", col("segment") * len(indexes) + i)
        for i, postings in enumerate(indexes)
    )


def search(
    postings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    query_id: str = "query_id",
    k1_tenths: int = 8,
    b_percent: int = 90,
    batch_terms: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_id, text`` row, as 1-based ``rank``, ``doc_id`` and ``score``.

    Query terms are deduplicated. Only positive scores are returned, and ties are broken by ascending ``doc_id``,
    nulls last. A null, empty or unmatched query returns no rows, as does any query on an empty corpus. Duplicate
    queries each get their own results. ``batch_terms`` is the number of query terms sent to the tasks per batch
    and affects only the execution plan; the last query of a batch may exceed it.
    """
    if min(k, batch_terms, k1_tenths + 1) < 1 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k and the batch size start at 1, k1 at 0, and b lies between 0 and 100 percent."
        )
    spark = postings.sparkSession
    doc_lengths = postings.where(col("term") == "").select(
        explode("lengths").alias("length")
    )
    scorer = Bm25(
        *doc_lengths.agg(count_if(col("length") > 0), F.sum("length")).first(),
        k1_tenths,
        b_percent,
    )
    tokenized_df = queries.select(
        col(query_id).alias("id"), distinct_terms().alias("terms")
    ).withColumn("size", size("terms"))
    numbered_df = store(
        tokenized_df.where("size > 0").withColumn(
            "query", monotonically_increasing_id()
        )
    )
    running_totals = with_running_total(numbered_df, (), ["query"], "size")
    total_terms = (
        (numbered_df.agg(F.sum("size")).first()[0] or 0) if scorer.n_documents else 0
    )

    hits = [create_small_table(spark, [], f"{_HITS_SCHEMA}, place int")]
    for start in range(0, total_terms, batch_terms):
        batch = dict(
            running_totals.where(col("before").between(start, start + batch_terms - 1))[
                "query", "terms"
            ].collect()
        )
        if batch:
            with removing_scratch_tables(spark), releasing_shuffles(spark):
                hits.append(
                    write_table(
                        _search_batch(postings, batch, scorer, k),
                        new_scratch_path(spark, "hits"),
                    )
                )
    results = join_lookup(
        union_all(hits), numbered_df.select("query", "id"), "query", "inner"
    )
    return results.select(
        col("id").alias(query_id), col("place").alias("rank"), "doc_id", "score"
    )


def _search_batch(
    postings: DataFrame, batch: dict[int, list[str]], scorer: Bm25, k: int
) -> DataFrame:
    spark = postings.sparkSession
    terms_df = create_small_table(
        spark, zip(sorted(set().union(*batch.values()))), "term string"
    )
    doc_freqs = (
        postings.join(broadcast(terms_df), "term")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
        .collect()
    )
    doc_freqs.sort(key=lambda row: (row.df, row.term))
    term_ids = {row.term: term_id for term_id, row in enumerate(doc_freqs)}
    weights = np.array([scorer.weight(row.df) for row in doc_freqs], np.int64)
    query_terms = {
        query: np.array(sorted(term_ids[t] for t in terms if t in term_ids), int)
        for query, terms in batch.items()
    }
    summary_terms = _select_summary_terms(list(query_terms.values()), len(term_ids))

    term_ids_df = create_small_table(
        spark, [("", -1), *term_ids.items()], "term string, number int"
    )
    posting_lists = (
        postings.join(broadcast(term_ids_df), "term")
        .withColumn("term", col("number"))
        .drop("number", "df")
    )
    arrow_schemas = {
        schema: to_arrow_schema(StructType.fromDDL(schema))
        for schema in (_BLOCKED_POSTINGS_SCHEMA, _HITS_SCHEMA)
    }
    # Each task gets its own copy of this dict, which tracks every query's top scores across segments.
    top_scores = dict.fromkeys(query_terms, np.zeros(0, np.int64))

    def build_blocks(table: pa.Table) -> pa.Table:
        return pa.table(
            _build_segment_blocks(
                table.sort_by("term"), scorer, weights, summary_terms
            ),
            arrow_schemas[_BLOCKED_POSTINGS_SCHEMA],
        )

    def search_blocks(table: pa.Table) -> pa.Table:
        return pa.table(
            _search_segment(
                table.sort_by("term"), scorer, weights, query_terms, top_scores, k
            ),
            arrow_schemas[_HITS_SCHEMA],
        )

    # Segments are small but compute-heavy, so adaptive query execution must not coalesce them into a few partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = store(
        posting_lists.repartition(num_partitions, "segment")
        .groupBy("segment")
        .applyInArrow(build_blocks, _BLOCKED_POSTINGS_SCHEMA)
    )
    hits_df = (
        blocks_df.repartition(num_partitions, "segment")
        .groupBy("segment")
        .applyInArrow(search_blocks, _HITS_SCHEMA)
    )
    return top_k_rows(hits_df, [desc("score"), asc_nulls_last("doc_id")], k, "query")


def _select_summary_terms(
    queries: Sequence[np.ndarray], n_terms: int
) -> list[np.ndarray]:
    """Return, for each term, the term itself and the highest-weighted later terms that co-occur with it in a query."""
    cooccurring_terms: list[list[np.ndarray]] = [[] for _ in range(n_terms)]
    for query in queries:
        for position, term in enumerate(query):
            cooccurring_terms[term].append(query[position : position + _SUMMARY_TERMS])
    return [
        np.unique(np.concatenate(parts))[:_SUMMARY_TERMS].astype(np.int32)
        for parts in cooccurring_terms
    ]


def _build_inverted_index(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    min_doc_bytes = _SEGMENT_BYTES // _SEGMENT_DOCUMENTS
    segments = (
        batch[row_slice].sort_by("doc_id")
        for batch in batches
        for row_slice in slices_by_size(
            np.maximum(pc.binary_length(batch["text"]).to_numpy(), min_doc_bytes),
            _SEGMENT_BYTES,
        )
    )
    for segment_number, docs in enumerate(segments):
        validity, text_offsets, text = docs["text"].buffers()
        normalized_buffers = [
            validity,
            text_offsets,
            pa.py_buffer(text.to_pybytes().translate(_TERM_BYTE_TABLE)),
        ]
        token_ids, offsets, vocabulary = split_words(
            pa.Array.from_buffers(docs["text"].type, len(docs), normalized_buffers)
        )
        term_doc_keys, counts = np.unique(
            token_ids.astype(np.int64) * len(docs) + offsets_to_segment_ids(offsets),
            return_counts=True,
        )
        terms, doc_indices = np.divmod(term_doc_keys, len(docs))
        doc_freqs = np.append(0, np.bincount(terms))
        null_padding = [None] * len(vocabulary)
        yield {
            "number": np.full(len(doc_freqs), segment_number),
            "term": pa.concat_arrays([pa.array([""], vocabulary.type), vocabulary]),
            "df": doc_freqs,
            "docs": _pack_arrays(doc_indices, doc_freqs, "docs"),
            "counts": _pack_arrays(counts, doc_freqs, "counts"),
            "doc_ids": [docs["doc_id"].to_pylist(), *null_padding],
            "lengths": [np.diff(offsets), *null_padding],
        }


def _load_segment(table: pa.Table, scorer: Bm25, weights: np.ndarray) -> Segment:
    doc_freqs = np.zeros(len(weights), np.int64)
    doc_lengths = table["lengths"][0].as_py()
    doc_freqs[table["term"].to_numpy()[1:]] = (
        pc.binary_length(table["docs"]).to_numpy()[1:]
        // np.dtype(_COLUMN_DTYPES["docs"]).itemsize
    )
    docs = _unpack_arrays(table, "docs")
    counts = _unpack_arrays(table, "counts").astype(np.int64)
    return Segment(
        len(doc_lengths),
        lengths_to_offsets(doc_freqs),
        docs,
        scorer.impacts(np.repeat(weights, doc_freqs), counts, docs, doc_lengths),
    )


def _build_segment_blocks(
    table: pa.Table, scorer: Bm25, weights: np.ndarray, summary_terms: list[np.ndarray]
) -> dict:
    segment = _load_segment(table, scorer, weights)
    empty = np.zeros(0, np.uint8)
    orders, blocks = zip(
        (empty, PostingBlocks(empty, empty, empty)),
        *cluster_posting_lists(segment, summary_terms),
    )
    doc_freqs = np.array([len(order) for order in orders])
    permutation = np.concatenate(orders) + np.repeat(
        lengths_to_offsets(doc_freqs)[:-1], doc_freqs
    )
    columns = {name: table[name] for name in ("segment", "term", "doc_ids", "lengths")}
    columns |= {
        name: _pack_arrays(_unpack_arrays(table, name)[permutation], doc_freqs, name)
        for name in ("docs", "counts")
    }
    for name, parts in zip(PostingBlocks._fields, zip(*blocks)):
        columns[name] = _pack_arrays(
            np.concatenate(parts, axis=None), [part.size for part in parts], name
        )
    return columns


def _search_segment(
    table: pa.Table,
    scorer: Bm25,
    weights: np.ndarray,
    query_terms: dict[int, np.ndarray],
    top_scores: dict,
    k: int,
) -> dict:
    blocks, posting_lists = {}, table.slice(1)
    arrays = [
        [
            np.frombuffer(value, _COLUMN_DTYPES[name])
            for value in posting_lists[name].to_pylist()
        ]
        for name in PostingBlocks._fields
    ]
    for term, coordinates, sizes, summaries in zip(
        posting_lists["term"].to_pylist(), *arrays
    ):
        blocks[term] = PostingBlocks(
            coordinates, sizes, summaries.reshape(len(sizes), -1)
        )
    searcher = SegmentSearcher(_load_segment(table, scorer, weights), blocks)
    doc_ids = table["doc_ids"][0].as_py()
    hits = {"query": [], "doc_id": [], "score": []}
    for query, terms in query_terms.items():
        docs, scores = searcher.top(terms, k, top_scores[query])
        top_scores[query] = np.sort(np.append(top_scores[query], scores))[-k:]
        hits["query"] += [query] * len(docs)
        hits["doc_id"] += [doc_ids[doc] for doc in docs]
        hits["score"] += scores.tolist()
    return hits


def _pack_arrays(values: np.ndarray, lengths: Sequence[int], column: str) -> pa.Array:
    """Pack consecutive runs of numbers into binary values, which Spark copies whole rather than element by element."""
    values = values.astype(_COLUMN_DTYPES[column])
    buffers = [
        None,
        pa.py_buffer(values.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _unpack_arrays(table: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), _COLUMN_DTYPES[column])
