"""Exact SentencePiece token counts, using vectorised BPE merges over all pre-tokens of a batch."""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from foldwise.llm.batches import annotate, lengths_to_offsets, segment_sums, text_slices
from foldwise.llm.pair_merging import PairMerger
from foldwise.llm.tokenizer_files import read_tokenizer

# SentencePiece encodes a space as this character and treats the two as equivalent.
_SPACE_MARK = "▁"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# Pre-tokens are deduplicated within a slice before merging, so larger slices save work.
_SLICE_BYTES = 8 << 20


class SentencePieceCounter:
    """Counts tokens for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, scores: dict[str, float], prefix: str):
        self.prefix = prefix
        # Symbols 0 to 3 represent out-of-vocabulary characters, which fall back to one token per byte.
        symbols = {piece: symbol for symbol, piece in enumerate(scores, start=4)}
        # The last entry is for positions consumed by a merge, which produce no token.
        self.tokens_per_symbol = np.array([1, 2, 3, 4, *[1] * len(symbols), 0], np.int8)
        self.alphabet = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.merger = PairMerger(
            {
                (symbols[piece[:split]], symbols[piece[split:]]): (
                    ranks[score],
                    symbols[piece],
                )
                for piece, score in scores.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            }
        )

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        parts = [self._pre_tokens(texts[part]) for part in text_slices(texts)]
        dict_encoded = (
            pa.chunked_array([part.values for part in parts])
            .dictionary_encode()
            .combine_chunks()
        )
        n_pre_tokens = np.concatenate(
            [part.value_lengths().to_numpy() for part in parts]
        )
        n_tokens = segment_sums(
            self._count(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()],
            lengths_to_offsets(n_pre_tokens),
        )
        n_bytes = pc.binary_length(texts).to_numpy()
        return {"n_bytes": n_bytes, "n_tokens": np.where(n_bytes > 0, n_tokens, 0)}

    def _pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text before every run of spaces. No vocabulary piece crosses such a boundary."""
        encoded = [self.prefix.encode() + text for text in _replace_space_marks(texts)]
        content = b"".join(encoded)
        text_offsets = lengths_to_offsets(np.array([len(text) for text in encoded]))
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), pre_tokens
        )

    def _count(self, pre_tokens: pa.Array) -> np.ndarray:
        symbol_by_code_point = np.repeat(
            np.arange(4, dtype=np.int32),
            np.diff([0, *_UTF8_LENGTH_BOUNDARIES, sys.maxunicode + 1]),
        )
        symbol_by_code_point[list(self.alphabet)] = list(self.alphabet.values())
        code_points = np.frombuffer(
            "".join(pre_tokens.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        merged = self.merger.merge(symbol_by_code_point[code_points], lengths)
        return segment_sums(self.tokens_per_symbol[merged], lengths_to_offsets(lengths))


def _replace_space_marks(texts: pa.Array) -> list[bytes]:
    return [
        text.replace(_SPACE_MARK.encode(), b" ")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def load_token_counter(model_bytes: bytes) -> SentencePieceCounter:
    model = ModelProto.FromString(model_bytes)
    scores = {
        p.piece.replace(_SPACE_MARK, " "): p.score
        for p in model.pieces
        if p.type == p.NORMAL
    }
    _require_supported_model(model, scores)
    return SentencePieceCounter(
        scores, " " if model.normalizer_spec.add_dummy_prefix else ""
    )


def _require_supported_model(model: ModelProto, pieces: dict[str, float]) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is not a BPE model with byte fallback": trainer.model_type != TrainerSpec.BPE
        or not trainer.byte_fallback,
        "normalises its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces
        ),
        "has pieces that reach across words": any(
            re.search("[^ ] ", piece) for piece in pieces
        ),
        "has pieces with unknown characters": not set("".join(pieces)) <= pieces.keys(),
    }
    if violations := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"Counts would not be exact: the model {' and '.join(violations)}."
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, using a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and special token strings are treated as ordinary text. Null and empty
    texts have no tokens, and empty input gives empty output. Rows are counted independently, including
    duplicates, without a shuffle.
    """
    counter = load_token_counter(read_tokenizer(docs.sparkSession, model_path))
    return annotate(
        docs, counter, "n_bytes long, n_tokens long", slice_bytes=_SLICE_BYTES
    )
