import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.batches import lengths_to_offsets
from foldwise.llm.lexical_search import (
    TERM_PATTERN,
    build_postings,
    merge_postings,
    search,
)
from foldwise.llm.posting_blocks import SegmentSearcher, Segment, cluster_posting_lists
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    generate_text,
    read_sql_statement,
    with_conflicting_columns,
)

QUERY_SCHEMA = "query_id long, text string"


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))

    docs = [(row[0], tf) for row in rows if (tf := count_terms(row[1]))]
    doc_freq = Counter(term for _, tf in docs for term in tf)
    total_terms = sum(tf.total() for _, tf in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }
    hits = Counter()
    for query_id, text in queries:
        query_terms, scored = count_terms(text), []
        for doc_id, tf in docs:
            norm = 10 + 90 * tf.total() * len(docs) // total_terms
            if score := sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * norm))
                for t in query_terms
                if t in tf
            ):
                scored.append((doc_id, score))
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits.update((query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1))
    return hits


def build_searcher(impacts: np.ndarray, summary_terms: int) -> SegmentSearcher:
    """Build a searcher over blocked posting lists from a dense term-document impact matrix."""
    terms, docs = np.nonzero(impacts)
    offsets = lengths_to_offsets(np.count_nonzero(impacts, axis=1))
    segment = Segment(impacts.shape[1], offsets, docs.copy(), impacts[terms, docs])
    blocks = {}
    coordinates = [
        np.arange(len(impacts))[term : term + summary_terms]
        for term in range(len(impacts))
    ]
    for term, (order, term_blocks) in zip(
        np.unique(terms), cluster_posting_lists(segment, coordinates)
    ):
        docs[offsets[term] : offsets[term + 1]], blocks[term] = (
            segment.members(term)[order],
            term_blocks,
        )
    return SegmentSearcher(
        Segment(impacts.shape[1], offsets, docs, impacts[terms, docs]), blocks
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.sampled_from([2, 300, 10**10]),
    st.integers(1, 12),
    st.integers(1, 6),
)
def test_block_skipping_preserves_top_k(seed, max_impact, summary_terms, k):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, max_impact + 1, (12, 80)) * (
        rng.random((12, 80)) < rng.random((12, 1)) ** 2
    )
    query = np.flatnonzero(rng.random(12) < 0.5)
    scores = impacts[query].sum(axis=0)
    expected = [doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]]
    top_docs, top_scores = build_searcher(impacts, summary_terms).top(
        query, k, np.zeros(0, int)
    )
    assert (
        top_docs.tolist() == expected
        and top_scores.tolist() == scores[expected].tolist()
    )


def test_clusters_similar_documents_and_skips_most_blocks():
    # Every document contains term 0, plus the terms of one of eight topics.
    rng = np.random.default_rng(0)
    topics = rng.integers(8, size=4000)
    impacts = rng.integers(900, 1000, (41, 4000))
    impacts[1:] *= np.arange(40)[:, None] // 5 == topics
    searcher = build_searcher(impacts, 41)
    coordinates, sizes, summaries = searcher.blocks[0]
    for block, summary in zip(
        np.split(searcher.segment.members(0), np.cumsum(sizes)[:-1]),
        summaries,
        strict=True,
    ):
        slack = summary * searcher.segment.steps[coordinates] - impacts[:, block].max(
            axis=1
        )
        assert len(set(topics[block])) == 1 and (0 <= slack).all() and (slack < 4).all()
    searcher.top(np.arange(6), 10, np.full(10, 5000))
    assert searcher.n_scored == (
        topics == 0
    ).sum() and searcher.n_skipped_blocks > 0.7 * len(sizes)


def test_searches_across_segments_and_batches_with_many_duplicates(spark, table):
    rows = make_document_rows(
        generate_text(seed if seed % 3 else 0, 20 + seed % 3 * seed)
        for seed in range(300)
    )
    queries = [(query_id, generate_text(query_id, 12)) for query_id in range(12)]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        postings = build_postings(documents(spark, rows))
    assert postings.select("segment").distinct().count() >= 10
    actual = search(postings, table(QUERY_SCHEMA, *queries), batch_terms=70)
    assert Counter(support.values(actual)) == brute_force_search(rows, queries, 10)


def test_handles_edge_case_documents_and_queries(table, odd_docs):
    queries = [(row[0], row[1]) for row in EDGE_CASE_ROWS] + [
        (20, "ONE one, two!"),
        (21, "unheard"),
        (22, "àéİß"),
    ]
    actual = search(
        build_postings(odd_docs),
        with_conflicting_columns(table(QUERY_SCHEMA, *queries)),
        k=3,
    )
    assert Counter(support.values(actual)) == brute_force_search(
        EDGE_CASE_ROWS, queries, 3
    )


def test_returns_empty_without_matches_and_rejects_invalid_k(spark, table, no_docs):
    nonempty_docs, blank_docs = (
        documents(spark, make_document_rows(texts)) for texts in (["a b"], [None, "?!"])
    )
    for docs, queries in [
        (no_docs, [(1, "a")]),
        (blank_docs, [(1, "a")]),
        (nonempty_docs, []),
        (nonempty_docs, [(1, "c")]),
    ]:
        actual = search(build_postings(docs), table(QUERY_SCHEMA, *queries))
        assert actual.isEmpty() and actual.columns == [
            "query_id",
            "rank",
            "doc_id",
            "score",
        ]
    with pytest.raises(ValueError, match="start at 1"):
        search(build_postings(nonempty_docs), table(QUERY_SCHEMA), k=0)


def test_benchmark_search_matches_reference_sql(spark, medium_data):
    with support.plans_that_scale(spark):
        actual = jobs.benchmark_search(spark, medium_data).toArrow()
    support.assert_same_rows(
        actual,
        support.connect_duckdb(medium_data)
        .sql(read_sql_statement("benchmark_search"))
        .to_arrow_table(),
    )


def test_merged_indexes_match_full_corpus_search(table):
    rng = np.random.default_rng(4)
    rows = [
        (doc_id, " ".join(f"w{word}" for word in rng.zipf(1.5, 5 + doc_id)))
        for doc_id in range(60)
    ]
    queries = [(0, "w1 w7"), (1, "w2 w3 w20")]
    indexes = [
        build_postings(table("doc_id long, text string", *batch))
        for batch in (rows[:20], rows[20:45], rows[45:])
    ]
    actual = search(
        merge_postings([merge_postings(indexes[:2]), indexes[2]]),
        table(QUERY_SCHEMA, *queries),
        k=5,
    )
    assert Counter(map(tuple, actual.collect())) == brute_force_search(rows, queries, 5)
