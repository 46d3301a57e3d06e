import heapq
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, lit

from foldwise.functions.randomness import shuffle_key
from foldwise.llm import jobs
from foldwise.llm.apportionment import allocate_with_caps, sainte_lague
from foldwise.llm.mixing import (
    round_robin_weights,
    plan_source_mix,
    weights_by_name,
    repeat_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words
from tests.support import get_physical_plan, plans_that_scale, values


def reference_apportionment(votes: list[int], house_size: int) -> list[int]:
    seats = [0] * len(votes)
    heap = sorted((-Fraction(count), party) for party, count in enumerate(votes))
    for _ in range(house_size):
        _, party = heapq.heappop(heap)
        seats[party] += 1
        heapq.heappush(heap, (-Fraction(votes[party], 2 * seats[party] + 1), party))
    return seats


def reference_capped_shares(sizes: dict, weights: dict, total: float) -> dict:
    shares = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source, share in shares.items()
        if share > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_capped_shares(sizes, uncapped_weights, total - sum(capped.values()))
        if capped
        else shares
    )


def test_sainte_lague_matches_reference(table):
    rng = random.Random(1)
    cases = [
        ([53, 24, 23], 7),
        ([10, 10, 10], 4),
        ([5], 0),
        ([1000] + [1] * 60, 500),
        ([1] * 40, 20),
    ]
    cases += [
        (rng.choices(range(1, 30), k=rng.randint(1, 25)), rng.randint(0, 400))
        for _ in range(30)
    ]
    rows = [
        (house, size, party, count)
        for house, (votes, size) in enumerate(cases)
        for party, count in enumerate(votes)
    ]
    seats_df = sainte_lague(
        table("house int, house_size long, party int, votes long", *rows)
    )
    seats = values(seats_df, "seats", order=["house", "party"])
    assert seats[:7] == [3, 2, 2, 2, 1, 1, 0]
    assert seats == [
        count for case in cases for count in reference_apportionment(*case)
    ]


def test_allocate_with_caps_redistributes_excess(table):
    weights_df = table(
        "id int, weight double, cap long",
        (0, 5.0, 10),
        (1, 2.0, 40),
        (2, 1.0, 500),
        (3, 0.0, 9),
    )
    for total, expected in [
        (100, [10, 40, 50, 0]),
        (8, [5, 2, 1, 0]),
        (9999, [10, 40, 500, 0]),
    ]:
        share = allocate_with_caps(weights_df, total, col("weight"), col("cap"))
        assert values(weights_df.withColumn("share", share), "share") == expected


def test_mix_meets_targets_on_edge_case_rows(odd_docs):
    mix = plan_source_mix(
        odd_docs,
        round_robin_weights([5, 2, 1]),
        volume=1.5,
        block_words=1,
        shard_documents=4,
    ).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in mix:
        assert row.size == len(words(row.text)) and 0 <= row.taken <= 2 * row.size
        assert all(0 <= span.start < span.end <= row.size for span in row.spans)
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    source_order = ["", "books", "news", "web", "\uffff", "😀", None]
    targets = reference_capped_shares(
        sizes, dict(zip(source_order, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )
    assert len(mix) == len(EDGE_CASE_ROWS)
    assert {row.source: row.source_size for row in mix} == sizes
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=1)


def test_skewed_source_is_sharded_and_sample_depends_only_on_seed(spark):
    rows = [
        (n, "w " * (1 + n % 17), "en", "hot" if n % 2 else f"s{n % 6}", 0)
        for n in range(600)
    ]
    weight_fn = weights_by_name({"hot": 1, "s0": 1, "s2": 1})

    def build_plan(num_partitions: int, seed: int):
        docs = documents(spark, rows).repartition(num_partitions)
        return plan_source_mix(
            docs, weight_fn, volume=0.75, shard_documents=50, seed=seed
        )

    baseline_df = build_plan(2, 0)
    assert (
        values(baseline_df, "taken")
        == values(build_plan(5, 0), "taken")
        != values(build_plan(2, 1), "taken")
    )
    mix = baseline_df.toPandas()
    assert mix.groupby("source").shard.nunique().to_dict() == {
        "hot": 6,
        "s0": 2,
        "s2": 2,
        "s4": 2,
    }
    assert mix[mix.source == "s4"].taken.sum() == 0
    assert (
        mix[mix.taken % mix["size"] > 0].groupby(["source", "shard"]).size().max() <= 2
    )
    assert Counter(values(repeat_documents(baseline_df), "doc_id")) == +Counter(
        dict(zip(mix.doc_id, mix.copies))
    )


def test_large_blocks_meet_targets_and_match_word_level_reference(spark):
    # The first source is capped, and each of its shards is shorter than a block.
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'a', IF(id % 50 = 1, 'b', 'c')) AS source",
        "repeat('w ', IF(source = 'a', 10, 40)) AS text",
    )
    mix = plan_source_mix(
        docs, round_robin_weights([5, 2, 1]), volume=1.9, block_words=2048
    )
    shuffle_keys = {
        "turn": shuffle_key("doc_id", "0/order"),
        "draw": shuffle_key([concat(lit("="), "source"), "shard"], "0/block"),
    }
    mix = (
        mix.withColumns(shuffle_keys)
        .drop("text", "spans")
        .toPandas()
        .sort_values("turn")
    )
    source_stats = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "source_size": "first"}
    )
    assert list(source_stats.target == 2 * source_stats.source_size) == [
        True,
        True,
        False,
    ]
    assert ((source_stats.taken - source_stats.target).abs() < 2048).all()
    for _, shard in mix.groupby(["source", "shard"]):
        word_doc_ids = shard.doc_id.repeat(shard["size"]).tolist()
        start = shard.draw.iloc[0] % (len(word_doc_ids) // 2048 + 1) * 2048
        expected = Counter(
            word_doc_ids[(start + offset) % len(word_doc_ids)]
            for offset in range(shard.taken.sum())
        )
        assert expected == +Counter(dict(zip(shard.doc_id, shard.taken)))
        assert (
            min(shard.quota.iloc[0] * 2048, 2 * len(word_doc_ids))
            <= shard.taken.sum()
            <= 2 * len(word_doc_ids)
        )


def test_handles_empty_input_and_documents_without_words(spark, no_docs):
    assert plan_source_mix(no_docs, round_robin_weights([1])).isEmpty()
    assert (
        values(
            plan_source_mix(
                documents(spark, EDGE_CASE_ROWS[:3]), round_robin_weights([1])
            ),
            "target",
            "taken",
        )
        == [(0, 0)] * 3
    )


def test_job_meets_targets_without_python_udfs(spark, medium_data):
    with plans_that_scale(spark):
        result = jobs.source_mix(spark, medium_data)
        mix = result.toPandas()
    source_stats = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert list(source_stats.taken) == pytest.approx(
        list(source_stats.target), rel=1e-3
    )
    assert "Python" not in get_physical_plan(result)
    # A shard has up to two partially sampled documents; rounding each to whole copies is off by at most half its size.
    tolerance = mix.groupby(["source", "shard"])["size"].max().groupby("source").sum()
    assert (
        (
            (mix.copies * mix["size"]).groupby(mix.source).sum() - source_stats.taken
        ).abs()
        <= tolerance
    ).all()
