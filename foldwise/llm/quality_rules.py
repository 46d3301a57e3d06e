"""Rule-based quality filtering: hard limits on length and repetition, then the share of content lines."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, isnotnull

from foldwise.functions.randomness import shuffle_key, uniform
from foldwise.llm.batches import (
    annotate,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from foldwise.llm.line_crf import LineCrf
from foldwise.llm.line_features import FEATURES, profile_texts
from foldwise.operators.ordering import top_k_rows

# Feature weights before training; positive values indicate content. Transitions favour keeping the same label.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": 2.5,
    "ends_sentence": 1.5,
    "is_notice": -3.0,
    "is_duplicate": -2.0,
    "share_repeated": -3.0,
    "share_stuttered": -4.0,
    "share_with_symbols": -7.0,
    "share_without_letters": -3.0,
    "share_shouted": -5.0,
    "share_links": -5.0,
}
PRIOR_CRF = LineCrf(
    np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]),
    np.array([[0.5, -0.5], [-0.5, 0.5]]),
)

# The concatenated training lines are split into sequences of this length.
_SEQUENCE_LINES = 24
_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    boilerplate_lines array<int>, content_share double"""


def assess_quality(
    docs: DataFrame,
    labeller: LineCrf = PRIOR_CRF,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics for each full ``text`` and a ``kept`` flag, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that contain a
      word and duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``boilerplate_lines``: zero-based line numbers labelled as boilerplate by Viterbi decoding with ``labeller``.
      ``content_share`` is the fraction of ``word_chars`` in the other lines. Lines without words are unlabelled.
    - ``kept``: the base checks pass and ``content_share`` is at least ``min_content_share``.

    A null or blank text has all counts 0 and fails. Rows are evaluated independently, including duplicates,
    and empty input gives empty output.
    """
    assessed = annotate(
        docs, partial(_assess_batch, labeller=labeller), _QUALITY_SCHEMA
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    is_kept = ~base_failed & (col("content_share") >= min_content_share)
    return assessed.withColumns({"base_failed": base_failed, "kept": is_kept})


def _assess_batch(texts: pa.Array, labeller: LineCrf) -> dict:
    profile = profile_texts(texts)
    is_content = labeller.decode(profile.features, profile.line_offsets)
    content_chars = segment_sums(profile.word_chars * is_content, profile.line_offsets)
    boilerplate_lines = profile.line_numbers[~is_content].astype(np.int32)
    return profile.counts | {
        "boilerplate_lines": pa.ListArray.from_arrays(
            lengths_to_offsets(~is_content)[profile.line_offsets], boilerplate_lines
        ),
        "content_share": content_chars / np.maximum(profile.counts["word_chars"], 1),
    }


def train_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1500,
    lines_per_document: int | None = 12,
    seed: int = 0,
) -> LineCrf:
    """Fit the line labeller to documents whose ``quality`` is given in ``labels`` as 0 or 1.

    Two parameters bound the training set. At most ``max_documents`` are sampled, half from each class.
    Features are computed on the full document, but only its middle ``lines_per_document`` lines are used, so
    that long documents do not dominate; ``None`` uses all lines. Lines inherit their document's label. The
    excerpts are concatenated in seeded random order, so that the model also sees label transitions. Null and
    conflicting labels are ignored. Returns ``PRIOR_CRF`` unless both classes are present.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    # Pre-filter on the random value, so that the two sorts do not grow with the table.
    random_value = uniform("doc_id", seed)
    class_counts = broadcast(valid_labels.groupBy("quality").count())
    candidates = (
        valid_labels.join(class_counts, "quality")
        .filter(random_value * col("count") < max_documents + 100)
        .drop("count")
    )
    sample = top_k_rows(
        candidates, [random_value, "doc_id"], max_documents // 2, "quality"
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    excerpts = annotate(
        texts,
        partial(_extract_training_sequences, most=lines_per_document),
        "run array<double>",
    ).filter("size(run) > 0")
    table = (
        excerpts.orderBy(shuffle_key("doc_id", f"{seed}/splice"), "run")
        .select("run", "quality")
        .limit(max_documents)
    )
    table = table.toArrow().combine_chunks()
    if len(set(table["quality"].to_pylist())) < 2:
        return PRIOR_CRF

    (feature_lists,) = table["run"].chunks
    features = feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    line_labels = np.repeat(
        table["quality"].to_numpy().astype(int),
        feature_lists.value_lengths().to_numpy() // len(FEATURES),
    )
    # Pad the last sequence by wrapping around to the first lines.
    line_indices = np.resize(
        np.arange(len(features)),
        (-(-len(features) // _SEQUENCE_LINES), _SEQUENCE_LINES),
    )
    return PRIOR_CRF.fitted(features[line_indices], line_labels[line_indices])


def _extract_training_sequences(texts: pa.Array, most: int | None) -> dict:
    """Return the features of each text's middle lines (up to ``most``) as one flat list per text."""
    profile = profile_texts(texts)
    n_lines = np.diff(profile.line_offsets)
    n_selected = np.clip(n_lines, 0, most)
    features = profile.features[
        concat_ranges(
            profile.line_offsets[:-1] + (n_lines - n_selected) // 2, n_selected
        )
    ]
    return {
        "run": pa.ListArray.from_arrays(
            lengths_to_offsets(n_selected * len(FEATURES)), features.ravel()
        )
    }
