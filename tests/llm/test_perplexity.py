import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.kneser_ney import sample_documents, train_language_model
from foldwise.llm.perplexity import score_perplexity, threshold_by_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    generate_text,
    words,
)
from tests.support import query, settings, values


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following its recursive definition."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        raw_counts = Counter(
            tokens[end - n : end]
            for tokens in map(self.tokens, texts)
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == 0
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram)][adjusted_count] += 1
        self.discounts = {
            n: self.estimate(counts) for n, counts in counts_of_counts.items()
        }
        self.mass = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, count) for count in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return 0, *words(text), 1

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3]:
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context: tuple, word) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.mass:
            return lower_order_prob
        (total, discount_mass), count = self.mass[context], self.followers[context].get(
            word, 0
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text: str | None) -> float:
        tokens = self.tokens(text)
        ngrams = [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        return math.exp(
            -np.mean([math.log(self.probability(*ngram)) for ngram in ngrams])
        )


TRAINING_TEXTS = {
    "en": [generate_text(seed, 150) for seed in range(100, 160)] + [None, "One"],
    "de": [generate_text(9, 70), generate_text(9, 70)],
    None: ["One two One"],
}


@pytest.mark.parametrize("order, hot_ngrams", [(3, 50), (2, 0)])
def test_perplexity_matches_reference_model(spark, odd_docs, order, hot_ngrams):
    train_df = documents(
        spark,
        [
            (0, text, lang, "web", 0)
            for lang, texts in TRAINING_TEXTS.items()
            for text in texts
        ],
    )
    model = train_language_model(train_df, order)
    # With this many partitions, each model shard has two replicas.
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        scored = score_perplexity(odd_docs.repartition(16), model, hot_ngrams).collect()

    reference_models = {
        lang: ReferenceKneserNeyModel(texts, order)
        for lang, texts in TRAINING_TEXTS.items()
    }
    english_model = reference_models["en"]
    assert english_model.discounts[2][1] != 0.5
    assert sum(
        english_model.probability(("ka",), word)
        for word in [*english_model.followers[()], "?"]
    ) == pytest.approx(1)
    expected = {
        (doc_id, lang, len(words(text))): (
            reference_models[lang].perplexity(text) if lang in reference_models else 0
        )
        for doc_id, text, lang, *_ in EDGE_CASE_ROWS
    }
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert {row[:3]: row.perplexity or 0 for row in scored} == pytest.approx(
        expected, rel=1e-6
    )


def test_threshold_is_computed_per_language(table):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 4.0),
        ("a", 9.0),
        ("b", 50.0),
        ("b", 50.0),
        ("c", None),
        (None, 7.0),
    ]
    result = threshold_by_language(table("lang string, perplexity double", *rows), 0.5)
    assert values(result, "threshold", "kept", order=["lang", "perplexity"]) == [
        (7, True),
        (3, True),
        (3, True),
        (3, False),
        (3, False),
        (50, True),
        (50, True),
        (None, True),
    ]


def test_training_sample_is_capped_per_language(spark):
    rows = [
        (doc_id, "x" * 99, "en" if doc_id < 97 else None, "web", 99)
        for doc_id in range(100)
    ]
    sample = sample_documents(
        documents(spark, rows), spark.range(50, 100).toDF("doc_id"), 1000
    ).collect()
    assert Counter(row.lang for row in sample) == {"en": 10, None: 3}
    assert min(row.doc_id for row in sample) >= 50


def test_fractional_sample_scales_with_language_size(spark):
    rows = [
        (doc_id, "x" * 99, "en" if doc_id < 80 else str(doc_id // 99), "web", 99)
        for doc_id in range(100)
    ]
    sample = sample_documents(
        documents(spark, rows), spark.range(100).toDF("doc_id"), None, share=0.25
    ).collect()
    assert Counter(row.lang for row in sample) == {"en": 20, "0": 5, "1": 1}


def test_threshold_excludes_training_documents(table):
    rows = [(0, "a", 1.0), (1, "a", 2.0), (2, "a", 50.0), (3, "a", 90.0), (4, "b", 3.0)]
    scored = table("doc_id long, lang string, perplexity double", *rows)
    result = threshold_by_language(scored, 0.5, seen=table("doc_id long", 0, 1, 4))
    assert values(result, "threshold", "kept") == [(70, True)] * 3 + [
        (70, False),
        (None, True),
    ]


def test_uncapped_sample_includes_all_eligible_rows(spark, odd_docs):
    sample = (
        sample_documents(odd_docs, spark.range(5, 9).toDF("doc_id"), None)
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in sample) == [5, 6, 7, 8, 8, 8]


@pytest.mark.parametrize(
    ("texts", "options", "expected"),
    [
        ([letter * 1_000_000 for letter in "abcde"], {"training_share": None}, "abcde"),
        (
            [letter * 99 for letter in "a" * 200 + "bcd"],
            {"training_share": None, "max_training_bytes": 400},
            "abcd",
        ),
        ([letter * 99 for letter in "abcdefghijkl"], {}, "abcdefghijkl"),
    ],
    ids=["all text on request", "distinct texts within a bound", "all text by default"],
)
def test_job_selects_expected_training_documents(
    spark, monkeypatch, texts, options, expected
):
    docs = documents(
        spark, [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    )
    captured_letters = []
    tables = {
        "documents": docs,
        "labels": docs.selectExpr("doc_id", "1 quality", "0 toxic"),
    }

    def capture_training_data(train_df, order):
        captured_letters.extend(values(train_df.selectExpr("left(text, 1) letter")))
        raise InterruptedError

    monkeypatch.setattr(jobs, "read_table", lambda spark, folder, name: tables[name])
    monkeypatch.setattr(jobs, "train_language_model", capture_training_data)
    with pytest.raises(InterruptedError):
        jobs.perplexity_filter(spark, "", **options)
    assert "".join(captured_letters) == expected


def test_handles_empty_input(spark, no_docs):
    model = train_language_model(sample_documents(no_docs, no_docs, 1000))
    assert threshold_by_language(score_perplexity(no_docs, model)).isEmpty()
    unscored = threshold_by_language(
        score_perplexity(documents(spark, make_document_rows(["a b"])), model)
    )
    assert values(unscored, "perplexity", "kept") == [(None, True)]


def test_job_rejects_unseen_low_quality_documents(spark, medium_data):
    result = jobs.perplexity_filter(spark, medium_data).toPandas()
    keep_rate = (
        result.merge(query(medium_data, "FROM labels")).groupby("quality").kept.mean()
    )
    assert len(result) == len(query(medium_data, "SELECT doc_id FROM documents"))
    assert keep_rate[1] > 0.95 and keep_rate[0] < 0.6
