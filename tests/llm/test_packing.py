import struct
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import jobs
from foldwise.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound, repack
from foldwise.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from foldwise.llm.token_ids import load_encoder
from foldwise.llm.tokenizer_files import read_tokenizer, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import read_rows

TOKENIZER_PATH = tokenizer_path(jobs.PACKING_TOKENIZER)


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    item, *rest = lengths
    placements = {
        (*loads[:i], load + item, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + item <= capacity
    }
    return min(
        brute_force_min_bins(rest, capacity, next_loads)
        for next_loads in [*placements, (*loads, item)]
    )


def expected_chunks(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    chunks = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks[doc_id, start // capacity, start, len(chunk), checksum(chunk)] += 1
    return chunks


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def assert_valid_packing(packed: pd.DataFrame, capacity: int) -> None:
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == packed.offset + packed.length
    ).all() and end_offsets.max() <= capacity
    for _, pool in packed.groupby("pool"):
        assert set(pool.pool_sequences) == {pool.sequence_id.nunique()}
        assert set(pool.pool_bound) == {
            bin_count_lower_bound(pool.length.to_numpy(), capacity)
        }


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(
            st.lists(st.integers(1, c), min_size=1, max_size=7), st.just(c)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    items, capacity = case
    lengths = np.array(items)
    bins = best_fit_decreasing(lengths, capacity)
    repacked = repack(lengths, np.arange(len(items)), capacity)
    assert (
        max(np.bincount(bins, lengths).max(), np.bincount(repacked, lengths).max())
        <= capacity
    )
    assert (
        sum(items) / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= brute_force_min_bins(items, capacity)
        <= bins.max() + 1
    )
    assert repacked.max() <= bins.max()


def test_lower_bound_exceeds_total_length_bound_and_best_fit_picks_tightest_bin():
    assert bin_count_lower_bound(np.full(9, 34), 100) == 5
    assert bin_count_lower_bound(np.full(9, 51), 100) == 9
    assert list(best_fit_decreasing(np.array([1, 8, 6, 3]), 10)) == [1, 0, 1, 1]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    encode = load_encoder(read_tokenizer(spark, f"file://{tokenizer_path(name)}"))
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = st.sampled_from(
        [" ", "\n", "'S", "'ll", "the", "<|endoftext|>", "\u0301", "Σ", "İ", "e" * 300]
    )

    @settings(deadline=None, database=None, derandomize=True, max_examples=150)
    @given(
        st.lists(
            st.lists(fragments | st.characters(max_codepoint=0xFF) | st.text()).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encode(pa.array(texts))
        actual = [list(text_ids) for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_ids_match()


def test_edge_case_rows_round_trip(odd_docs):
    packed = pack_chunks(
        tokenize_and_chunk(odd_docs, TOKENIZER_PATH, 128, 0, with_ids=True),
        128,
        pool_pieces=300,
    )
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert Counter(row[:5] for row in chunks) == expected_chunks(EDGE_CASE_ROWS, 128)
    assert all(
        checksum(sequences[row.sequence_id][row.offset :][: row.length])
        == row.ids_crc32
        for row in chunks
    )
    assert_valid_packing(packed.drop("ids").toPandas(), 128)


def test_exchanges_reduce_sequence_count(table):
    lengths = np.random.default_rng(0).integers(15, 70, 1200).tolist()
    chunks_df = table("doc_id long, length long", *enumerate(lengths))
    before, after = (
        pack_chunks(chunks_df, 100, 60, exchanges).toPandas() for exchanges in (0, None)
    )
    assert sorted(zip(after.doc_id, after.length)) == list(enumerate(lengths))
    assert after.sequence_id.nunique() < before.sequence_id.nunique()
    assert_valid_packing(after, 100)


def test_duplicate_chunks_are_distributed_across_pools(table):
    packed = pack_chunks(
        table("doc_id long, length long", *[(1, 10)] * 1000), 100, pool_pieces=100
    ).toPandas()
    assert len(packed) == 1000 and packed.pool.value_counts().max() < 200


def test_handles_empty_input_and_rejects_oversized_chunks(no_docs, table):
    assert pack_chunks(tokenize_and_chunk(no_docs, TOKENIZER_PATH, 8, 0), 8).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_chunks(table("length long", 9), 8)


def test_job_sequence_count_is_near_lower_bound(spark, small_data):
    packed = jobs.sequence_packing(spark, small_data).toPandas()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    assert Counter(
        packed.iloc[:, :5].itertuples(index=False, name=None)
    ) == expected_chunks(rows, 2048)
    assert packed.sequence_id.nunique() <= 1.02 * packed.pool_bound.max()
    assert_valid_packing(packed, 2048)
