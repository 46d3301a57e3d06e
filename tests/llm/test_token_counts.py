from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from foldwise.llm import jobs
from foldwise.llm.pair_merging import MERGED_SLOT, PairMerger
from foldwise.llm.token_counts import count_tokens, load_token_counter
from foldwise.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import read_rows, values

TOKENIZER_PATH = tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=TOKENIZER_PATH)


def test_merges_lowest_rank_first_within_sequence_boundaries():
    merger = PairMerger(
        {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    )
    merged = merger.merge(np.array([1, 2, 3, 1, 1, 1, 2, 3]), np.array([3, 3, 0, 1, 1]))
    assert list(merged) == [123, MERGED_SLOT, MERGED_SLOT, 11, MERGED_SLOT, 1, 2, 3]


def test_token_counts_match_sentencepiece(library):
    token_counter = load_token_counter(Path(TOKENIZER_PATH).read_bytes())
    pieces = st.integers(0, library.vocab_size() - 1).map(library.id_to_piece)
    runs = st.builds(
        str.__mul__,
        st.sampled_from([" ", "▁", "a", "-", "\n", "ab"]),
        st.integers(1, 300),
    )
    unspaced_texts = st.integers(0, 99).map(
        lambda seed: generate_text(seed, 150).replace(" ", "")
    )

    @settings(deadline=None, database=None, derandomize=True, max_examples=150)
    @given(
        st.lists(
            st.lists(pieces | runs | unspaced_texts | st.text()).map("".join),
            min_size=1,
        )
    )
    def assert_counts_match(texts):
        assert list(token_counter(pa.array(texts))["n_tokens"]) == [
            len(library.encode(text)) for text in texts
        ]

    assert_counts_match()


def test_rejects_model_with_unsupported_normalization():
    model = ModelProto.FromString(Path(TOKENIZER_PATH).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalises"):
        load_token_counter(model.SerializeToString())


def test_handles_edge_case_rows_and_empty_table(odd_docs, no_docs, library):
    rows = count_tokens(odd_docs, TOKENIZER_PATH).fillna({"text": ""}).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (
            len(row.text.encode()),
            len(library.encode(row.text)),
        )
    assert count_tokens(no_docs, TOKENIZER_PATH).isEmpty()


def test_job_counts_tokens_without_truncation(spark, small_data, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")}
    token_counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in sorted(token_counts.items())
    ]
    assert values(jobs.document_token_counts(spark, small_data)) == expected
