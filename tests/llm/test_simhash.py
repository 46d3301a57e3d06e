import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from foldwise.llm import jobs
from foldwise.llm.byte_index import find_near_duplicate_edges
from foldwise.llm.components import connected_components
from foldwise.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    generate_text,
    words,
)
from tests.support import (
    get_physical_plan,
    plans_that_scale,
    read_rows,
    recorded,
    settings,
    values,
)


def reference_simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def brute_force_close_pairs(
    fingerprints: Iterable[int], distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def expected_groups(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {bits for _, bits in doc_fingerprints}
    expected = Counter()
    for component in find_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 2)
    ):
        members = [
            (doc_id, bits) for doc_id, bits in doc_fingerprints if bits in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{bits:016x}", min_doc_id) for doc_id, bits in members
        )
    return expected


@pytest.mark.parametrize(
    "distance, crowded", [(0, 2048), (1, 3), (2, 2048), (2, 3), (3, 3)]
)
def test_index_components_match_brute_force(table, distance, crowded):
    rng = random.Random(distance)
    unsigned = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(700):
        unsigned.append(
            rng.choice(unsigned)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {bits - 2**63 for bits in unsigned} | set(range(-150, 150))
    edges = find_near_duplicate_edges(
        table("bits long", *fingerprints), distance, crowded
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_edge_count_is_linear_for_dense_cluster(spark):
    assert (
        find_near_duplicate_edges(spark.range(2000).toDF("bits"), 2).count() <= 6 * 2000
    )


def test_connected_components_of_path_and_star_graphs(table):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (900, 900),
        (500, 100),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert values(connected_components(table("a long, b long", *edges))) == expected


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    assert Counter(
        map(tuple, find_near_duplicate_groups(odd_docs).collect())
    ) == expected_groups(EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 3, 4, 5, 6, 7, 8, 8, None, None, -(2**63)]
    )
    assert {row.first for row in deduplicated} == {"clash"}


def test_keeps_one_document_from_large_duplicate_group(spark):
    original = generate_text(0, 3000)
    texts = [
        generate_text(1, 200),
        *[original.upper()] * 150,
        *[f"{original} {n}" for n in range(150)],
        generate_text(2, 200),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            documents(spark, make_document_rows(texts))
        )
        assert (
            get_physical_plan(deduplicated_df).count(
                "Exchange hashpartitioning(__document"
            )
            == 2
        )
    assert values(deduplicated_df, "doc_id") == [0, 1, 301]


def test_large_duplicate_group_does_not_skew_shuffle(spark):
    docs_df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "id doc_id", "md5(string(IF(id % 3 = 0, 0, id))) text"
    )
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, no_broadcast_conf):
        groups_df = find_near_duplicate_groups(docs_df)
        with recorded(spark, "SparkListenerTaskEnd") as tasks:
            component_sizes = Counter(row.component_id for row in groups_df.collect())
    assert (component_sizes[0], len(component_sizes)) == (3000, 6001)
    assert (
        max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in tasks
        )
        < 9000 / 4
    )


@pytest.mark.parametrize("repeated_id", ["0L", "bigint(NULL)"])
def test_duplicate_rows_do_not_skew_shuffle(spark, repeated_id):
    docs_df = spark.range(0, 9000, numPartitions=4).selectExpr(
        f"IF(id % 3 = 0 AND id > 0, {repeated_id}, id) doc_id",
        "md5(string(IF(id % 3 = 0, 0, id))) text",
        "id n_chars",
    )
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, no_broadcast_conf), recorded(
        spark, "SparkListenerTaskEnd"
    ) as tasks:
        deduplicated = (
            drop_near_duplicates(docs_df).select("doc_id", "n_chars", "text").collect()
        )
    assert sorted(row[:2] for row in deduplicated) == [
        (i, i) for i in range(9000) if i % 3 or not i
    ]
    task_metrics = [task["Task Metrics"] for task in tasks if "Task Metrics" in task]
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < 9000 / 4
    )


def test_groups_include_every_duplicate_row(spark):
    docs_df = spark.range(2**16 + 3).selectExpr("least(id, 1) doc_id", "'same' text")
    counts_df = (
        find_near_duplicate_groups(docs_df).groupBy("doc_id", "component_id").count()
    )
    assert values(counts_df) == [(0, 0, 1), (1, 0, 2**16 + 2)]


def test_empty_table(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_job_matches_brute_force(spark, small_data):
    with plans_that_scale(spark):
        actual = Counter(
            map(tuple, jobs.simhash_components(spark, small_data).collect())
        )
    assert actual == expected_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    )
