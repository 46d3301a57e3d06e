"""Batch tokenization that produces the same token ids as the ``tokenizers`` library."""

import json
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from foldwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slices_by_size,
    split_words,
)
from foldwise.llm.pair_merging import MERGED_SLOT, PairMerger

# Normaliser and split pattern of lower-casing BPE tokenizers with an end-of-word suffix. Tokens never span whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable ASCII and Latin-1 letters, which are normalised and classified identically in every Unicode version.
_SIMPLE_WORD_PATTERN = "^[!-~À-ÿ]+$"


class Ragged(NamedTuple):
    """A ragged array of ids, where list ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def joined(self, indices: np.ndarray, group_offsets: np.ndarray) -> "Ragged":
        """Gather the lists at ``indices`` and concatenate them within each group delimited by ``group_offsets``."""
        lengths = np.diff(self.offsets)
        ids = [self.ids[:0]]
        group_lengths = [self.offsets[:0]]
        for chunk in slices_by_size(np.diff(group_offsets), 1 << 17):
            bounds = group_offsets[chunk.start : chunk.stop + 1]
            selected = indices[bounds[0] : bounds[-1]]
            ids.append(
                self.ids[concat_ranges(self.offsets[selected], lengths[selected])]
            )
            group_lengths.append(segment_sums(lengths[selected], bounds - bounds[0]))
        return Ragged(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(group_lengths))
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets[:-1], other.offsets + len(self.ids)])
        return Ragged(np.concatenate([self.ids, other.ids]), offsets)


class LibraryEncoder:
    """Encodes texts with any ``tokenizer.json``, without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes):
        self.definition, self.tokenizer = definition, None

    def __call__(self, texts: pa.Array) -> Ragged:
        if self.tokenizer is None and len(texts):
            self.tokenizer = Tokenizer.from_buffer(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        encoded = [
            np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, "<u4"
            )
            for text in texts
        ]
        return Ragged(
            np.concatenate([np.zeros(0, "<u4"), *encoded]),
            lengths_to_offsets([len(ids) for ids in encoded]),
        )


class WordwiseEncoder:
    """Encodes each distinct word in a batch once, using vectorised BPE for simple words and the library otherwise."""

    def __init__(self, config: dict, library_encoder: LibraryEncoder):
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merger = PairMerger(
            {
                (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self.inner_byte = np.array(
            [vocabulary[char] for char in _byte_level_alphabet()], np.int32
        )
        self.final_byte = np.array(
            [vocabulary[char + suffix] for char in _byte_level_alphabet()], np.int32
        )
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self.library = library_encoder

    def __call__(self, texts: pa.Array) -> Ragged:
        words = split_words(texts)
        is_simple = pc.match_substring_regex(words.vocabulary, _SIMPLE_WORD_PATTERN)
        for special_token in self.special_strings:
            is_simple = pc.and_not(
                is_simple, pc.match_substring(words.vocabulary, special_token)
            )
        is_simple = is_simple.to_numpy(zero_copy_only=False)
        encoded = self._merge(words.vocabulary.filter(is_simple))
        encoded = encoded.followed_by(self.library(words.vocabulary.filter(~is_simple)))
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            ).astype(np.int32)
            - 1
        )
        return encoded.joined(indices[words.ids], words.offsets)

    def _merge(self, words: pa.Array) -> Ragged:
        # Prefix each word with a newline, which is matched as an extra pre-token and marks the word boundary.
        pre_tokens = [
            pa.array(
                regex.findall(
                    f"\n|{_WORDWISE_PATTERN}", "\n".join(["", *chunk]).lower()
                ),
                pa.string(),
            )
            for chunk in (
                words[start : start + 50_000].to_pylist()
                for start in range(0, len(words), 50_000)
            )
        ]
        pre_tokens = pa.chunked_array(pre_tokens, pa.string())
        is_boundary = pc.equal(pre_tokens, "\n").to_numpy()
        dict_encoded = (
            pre_tokens.filter(~is_boundary).dictionary_encode().combine_chunks()
        )
        word_offsets = np.append(
            np.flatnonzero(is_boundary) - np.arange(len(words)), len(dict_encoded)
        )

        lengths = pc.binary_length(dict_encoded.dictionary).to_numpy()
        offsets = lengths_to_offsets(lengths)
        utf8_bytes = np.frombuffer(
            dict_encoded.dictionary.buffers()[2], np.uint8, offsets[-1]
        )
        symbols = self.inner_byte[utf8_bytes]
        symbols[offsets[1:] - 1] = self.final_byte[utf8_bytes[offsets[1:] - 1]]
        merged = self.merger.merge(symbols, lengths)
        is_token = merged != MERGED_SLOT
        ids_per_pre_token = Ragged(
            merged[is_token].astype("<u4"), lengths_to_offsets(is_token)[offsets]
        )
        return ids_per_pre_token.joined(dict_encoded.indices.to_numpy(), word_offsets)


def load_encoder(definition: bytes) -> LibraryEncoder | WordwiseEncoder:
    """Return the fastest encoder that exactly reproduces the tokenizer with this JSON definition."""
    config = json.loads(definition)
    library_encoder = LibraryEncoder(definition)
    model = config["model"]
    supports_wordwise = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"] or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    return (
        WordwiseEncoder(config, library_encoder)
        if supports_wordwise
        else library_encoder
    )


def _byte_level_alphabet() -> list[str]:
    """Return the byte-level BPE character for each byte: visible Latin-1 maps to itself, the rest to U+0100 onwards."""
    visible_bytes = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    substitute_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(substitute_code_points))
        for byte in range(0x100)
    ]
