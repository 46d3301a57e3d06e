"""Vectorised computation of per-text statistics and per-line features for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)

# Characters that indicate leftover markup or spam rather than prose.
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
# Phrases typical of legal notices, cookie banners and other site boilerplate.
_NOTICE_PATTERN = r"(?i)cookie|all rights reserved|copyright|©|privacy policy|terms of (use|service)|javascript|click here"
_SENTENCE_END_PATTERN = r"""[.?!…。？！]["'”’»)]?\s*$"""

FEATURES = (
    "bias",
    "log_words",
    "ends_sentence",
    "is_notice",
    "is_duplicate",
    "share_repeated",
    "share_stuttered",
    "share_with_symbols",
    "share_without_letters",
    "share_shouted",
    "share_links",
)


class TextProfile(NamedTuple):
    """Per-text ``counts``, plus ``features`` and ``word_chars`` for each non-blank line, grouped by text."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    word_chars: np.ndarray
    line_numbers: np.ndarray
    line_offsets: np.ndarray


def profile_texts(texts: pa.Array) -> TextProfile:
    split_lines = pc.split_pattern(texts, "\n")
    all_line_offsets = split_lines.offsets.to_numpy()
    word_ids, word_offsets, vocabulary = split_words(split_lines.values)
    text_offsets = word_offsets[all_line_offsets]

    has_words = np.diff(word_offsets) > 0
    lines = split_lines.values.filter(has_words)
    line_offsets = lengths_to_offsets(has_words)[all_line_offsets]
    n_words = np.diff(word_offsets)[has_words]
    line_text_ids = offsets_to_segment_ids(line_offsets)
    line_starts = word_offsets[:-1][has_words]

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_starts, dtype=np.int64)

    def match_words(pattern: str) -> np.ndarray:
        return _matches_regex(vocabulary, pattern)[word_ids]

    is_duplicate = pd.Index(
        line_text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    n_repeated_words = sum_per_line(_in_repeated_window(word_ids, text_offsets))
    word_chars = sum_per_line(pc.utf8_length(vocabulary).to_numpy()[word_ids])
    repeats_previous_word = word_ids == np.roll(word_ids, 1)
    repeats_previous_word[line_starts] = False
    symbol_counts = _count_symbols(vocabulary)[word_ids]
    features = {
        "bias": np.ones(len(lines)),
        "log_words": np.log(n_words) / 4,
        "ends_sentence": _matches_regex(vocabulary, _SENTENCE_END_PATTERN)[
            word_ids[line_starts + n_words - 1]
        ],
        "is_notice": _matches_regex(lines, _NOTICE_PATTERN),
        "is_duplicate": is_duplicate,
        "share_repeated": n_repeated_words / n_words,
        "share_stuttered": sum_per_line(repeats_previous_word) / n_words,
        "share_with_symbols": sum_per_line(symbol_counts > 0) / n_words,
        "share_without_letters": sum_per_line(~match_words(r"\pL")) / n_words,
        "share_shouted": sum_per_line(match_words(r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$|!!"))
        / n_words,
        "share_links": sum_per_line(match_words(r"https?://|www\.")) / n_words,
    }
    counts = {
        "n_words": np.diff(text_offsets),
        "word_chars": segment_sums(word_chars, line_offsets),
        "n_symbols": segment_sums(symbol_counts, text_offsets),
        "n_dup_lines": segment_sums(is_duplicate, line_offsets),
        "n_repeat_words": segment_sums(n_repeated_words, line_offsets),
    }
    line_numbers = np.flatnonzero(has_words) - all_line_offsets[line_text_ids]
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    return TextProfile(counts, feature_matrix, word_chars, line_numbers, line_offsets)


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _count_symbols(words: pa.Array) -> np.ndarray:
    counts = np.zeros(len(words), np.int64)
    has_symbol = _matches_regex(words, f"[{SYMBOLS}]")
    counts[has_symbol] = pc.count_substring_regex(
        words.filter(has_symbol), f"[{SYMBOLS}]"
    ).to_numpy()
    return counts


def _in_repeated_window(word_ids: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a ``WINDOW_WORDS``-word window that occurs more than once in its text.

    Window ids are exact rather than hashed: each id is built from the id of the window's prefix and the next word.
    """
    text_ids = offsets_to_segment_ids(text_offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + WINDOW_WORDS <= text_offsets[1:][text_ids]
    )
    base = int(word_ids.max(initial=0)) + 1
    window_ids = text_ids[starts]
    id_bound = len(text_offsets)
    for offset in range(WINDOW_WORDS):
        if id_bound * base >= 1 << 63:
            window_ids, id_bound = pd.factorize(window_ids)[0], len(window_ids)
        window_ids = window_ids * base + word_ids[starts + offset]
        id_bound = id_bound * base
    repeated_starts = starts[pd.Index(window_ids).duplicated(keep=False)]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
