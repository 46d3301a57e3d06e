import zlib
from bisect import bisect_left
from itertools import product

import pandas as pd
import pytest

from foldwise.functions.randomness import shuffle_key
from foldwise.llm import jobs, sharding
from foldwise.llm.sharding import VirtualNode, assign_shards, route_arcs, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import get_physical_plan, plans_that_scale, read_rows, values


def assert_balanced(sharded: pd.DataFrame, shards: int) -> None:
    slots = [sorted(sharded.slot[sharded.shard == shard]) for shard in range(shards)]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(sharded)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_overflow_is_routed_clockwise_past_full_shards():
    ring = [VirtualNode(10, 0, 0), VirtualNode(20, 1, 0), VirtualNode(30, 2, 0)]
    routes = [
        [tuple(run.values()) for run in runs]
        for runs in route_arcs(ring, [0, 5, 3, 1], [3, 3, 3])
    ]
    assert routes == [[], [(0, 1, 0), (3, 0, 1)], [(5, 2, 0)], [(8, 0, 0)]]


def test_keys_are_reassigned_only_when_home_shard_is_full(spark):
    keys_df = (
        spark.range(5000).toDF("doc_id").withColumn("point", shuffle_key("doc_id", 0))
    )
    sharded = assign_shards(keys_df, 7, slack=0.05, virtual_nodes=5).toPandas()
    ring = sharding._build_hash_ring(spark, 7, 5, 0)
    assert list(sharded.home_shard) == [
        ring[bisect_left(ring, (point,)) % len(ring)].shard for point in sharded.point
    ]
    loads = sharded.shard.value_counts()
    reassigned = sharded[sharded.shard != sharded.home_shard]
    assert loads.max() == 750 and set(loads[reassigned.home_shard]) == {750}


def test_shard_assignment_matches_sequential_reference(spark):
    keys_df = (
        spark.range(1003).toDF("doc_id").withColumn("point", shuffle_key("doc_id", 0))
    )
    sharded = assign_shards(keys_df, 6, virtual_nodes=3).collect()
    ring = sharding._build_hash_ring(spark, 6, 3, 0)
    capacities = sharding.compute_shard_capacities(1003, 6, 0)
    loads = [0] * 6
    expected = {}
    arcs = {row.point: bisect_left(ring, (row.point,)) for row in sharded}
    ordered_points = sorted(
        arcs, key=lambda point: (ring[arcs[point] % len(ring)].replica, point)
    )
    # The first pass tries only each key's home node. The second probes clockwise for the keys that overflowed.
    for max_probes in (1, len(ring)):
        for point, offset in product(ordered_points, range(max_probes)):
            shard = ring[(arcs[point] + offset) % len(ring)].shard
            if point not in expected and loads[shard] < capacities[shard]:
                expected[point] = (shard, loads[shard])
                loads[shard] += 1
    assert {row.point: (row.shard, row.slot) for row in sharded} == expected


def test_manifest_treats_null_text_as_empty_record(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS[:2]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        values(jobs.shard_manifest(spark, str(tmp_path)), "size", "text_crc32")
        == [(8, 0)] * 2
    )


def test_adding_a_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    baseline, repartitioned, resharded = (
        assign_shards(keys_df.repartition(num_partitions), shards)
        .orderBy("doc_id")
        .toPandas()
        for num_partitions, shards in [(2, 24), (5, 24), (2, 25)]
    )
    assert baseline.equals(repartitioned)
    assert (baseline.shard != resharded.shard).mean() < 2.5 / 25
    assert_balanced(resharded, 25)


def test_shards_stay_balanced_with_hot_key(spark):
    skewed_df = spark.range(3001).selectExpr(
        "IF(id % 3 = 0, NULL, id % 3 * id) doc_id", "id"
    )
    assert_balanced(assign_shards(skewed_df, 24, tie_break="id").toPandas(), 24)


def test_edge_case_rows_are_written_in_slot_order(odd_docs, tmp_path):
    write_shards(assign_shards(odd_docs, 5, tie_break="text"), str(tmp_path / "shards"))
    written = pd.read_parquet(tmp_path / "shards").astype({"shard": int})
    assert sorted(written.text.fillna("")) == sorted(
        text or "" for _, text, *_ in EDGE_CASE_ROWS
    )
    assert written.groupby("shard").slot.is_monotonic_increasing.all()
    assert_balanced(written, 5)


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 1, virtual_nodes=1).isEmpty()
    with pytest.raises(ValueError, match="virtual nodes"):
        assign_shards(no_docs, 0)


def test_manifest_covers_every_document_without_python_udfs(spark, small_data):
    with plans_that_scale(spark):
        manifest_df = jobs.shard_manifest(spark, small_data)
        manifest = manifest_df.toPandas()
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(small_data, "documents")
    }
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in contents.items()
    ]
    assert sorted(
        zip(manifest.doc_id, manifest["size"], manifest.text_crc32)
    ) == sorted(expected)
    assert "Python" not in get_physical_plan(manifest_df)
    assert_balanced(manifest, 24)
