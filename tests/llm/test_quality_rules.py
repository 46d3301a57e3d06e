from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldwise.llm import jobs
from foldwise.llm.line_crf import LineCrf
from foldwise.llm.line_features import profile_texts
from foldwise.llm.quality_rules import PRIOR_CRF, assess_quality, train_labeller
from foldwise.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    documents,
    generate_text,
    read_sql_statement,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, connect_duckdb, query, values

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NAV_MENU_TEXT = "Home | News | Sport | Weather | Contact"


def path_score(crf: LineCrf, features: np.ndarray, path: tuple[int, ...]) -> float:
    return features @ crf.weights @ path + sum(
        crf.transitions[transition] for transition in zip(path, path[1:])
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_likelihood_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    scores = {
        path: path_score(crf, features, path) for path in product((0, 1), repeat=7)
    }
    decoded = crf.decode(np.tile(features, (2, 1)), np.array([0, 7, 7, 14]))
    assert tuple(decoded) == 2 * max(scores, key=scores.get)

    labels = rng.integers(2, size=(1, 7))
    loss, gradient = crf.loss(features[None], labels)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels[0])]
    )
    for derivative, delta in zip(gradient, 1e-6 * np.eye(7)):
        perturbed_crf = LineCrf(
            crf.weights + delta[:3], crf.transitions + delta[3:].reshape(2, 2)
        )
        assert (
            perturbed_crf.loss(features[None], labels)[0] - loss
        ) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e\n\n \na b c d e\n \n<é> $",
        "a a a a a a b",
        "a b c d",
        "e a b c d e",
        None,
    ]
    assert values(
        assess_quality(documents(spark, make_document_rows(texts)).coalesce(1)),
        *METRIC_COLUMNS,
    ) == [
        (12, 14, 3, 1, 10, True),
        (7, 7, 0, 0, 6, True),
        (4, 4, 0, 0, 0, True),
        (6, 6, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
    ]


def test_metrics_match_sql_on_edge_case_rows(spark, tmp_path):
    boundary_texts = [
        " ".join(["a b c d e"] * 2 + [f"w{n}" for n in range(n_unique_words)])
        for n_unique_words in (39, 40)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + make_document_rows(boundary_texts))
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = (
        connect_duckdb(tmp_path)
        .sql(read_sql_statement("text_statistics"))
        .to_arrow_table()
    )
    assert_same_rows(
        assess_quality(with_conflicting_columns(docs))
        .select("doc_id", *METRIC_COLUMNS)
        .toArrow(),
        expected,
    )


def test_content_ratio_determines_kept_flag(spark):
    article = "\n".join(
        [
            NAV_MENU_TEXT,
            "",
            generate_text(1, 50),
            "A heading",
            generate_text(2, 50),
            "© Example. All rights reserved",
        ]
    )
    links = "\n".join(
        [generate_text(3, 12), *[f"page{n} | topic{n} | more{n}" for n in range(20)]]
    )
    article_row, links_row = (
        assess_quality(documents(spark, make_document_rows([article, links])))
        .orderBy("doc_id")
        .collect()
    )
    assert (article_row.boilerplate_lines, article_row.kept) == ([0, 7], True)
    assert (links_row.base_failed, links_row.kept) == (False, False)


def test_kept_flag_matches_brute_force_labelling(spark):
    rng = np.random.default_rng(0)
    line_factories = [
        lambda n: generate_text(n, 9),
        lambda n: generate_text(n, 9).upper(),
        lambda n: f"page{n} | topic{n} | more{n}",
    ]
    texts = [
        "\n".join(
            line_factories[rng.integers(3)](7 * n + line) for line in range(1 + n % 7)
        )
        for n in range(60)
    ]
    expected = []
    for text in texts:
        features = profile_texts(pa.array([text])).features
        line_sizes = [len("".join(words(x))) for x in text.split("\n")]
        best_path = max(
            product((1, 0), repeat=len(line_sizes)),
            key=partial(path_score, PRIOR_CRF, features),
        )
        expected.append(
            len(words(text)) >= 10
            and np.dot(best_path, line_sizes) >= sum(line_sizes) / 2
        )
    assert (
        values(assess_quality(documents(spark, make_document_rows(texts))), "kept")
        == expected
        and 9 < sum(expected) < 50
    )


@pytest.mark.parametrize("lines_per_document", [12, None])
def test_training_labels_override_prior(spark, table, lines_per_document):
    # Contrary to the prior, the uppercase documents are labelled as high quality.
    texts = [
        generate_text(seed, 75).upper() if seed % 2 else generate_text(seed, 75)
        for seed in range(120)
    ]
    docs = with_conflicting_columns(documents(spark, make_document_rows(texts)))
    labels = table(
        "doc_id long, quality int",
        *[(n, n % 2) for n in range(80)],
        (0, 1),
        (None, 1),
        (90, None),
    )
    held_out = assess_quality(
        docs.where("doc_id >= 80"),
        train_labeller(docs, labels, 1500, lines_per_document),
    )
    assert values(held_out, "kept") == [False, True] * 20


def test_handles_empty_input(no_docs, odd_docs, table):
    assert train_labeller(odd_docs, table("doc_id long, quality int")) is PRIOR_CRF
    assert (
        train_labeller(no_docs, table("doc_id long, quality int", (1, 0), (2, 1)))
        is PRIOR_CRF
    )
    assert assess_quality(no_docs).isEmpty()


def test_classifies_held_out_documents(spark, medium_data):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    assessed = assess_quality(
        docs, train_labeller(docs, labels.where("doc_id % 2 = 0"))
    ).where("NOT base_failed")
    held_out = (
        assessed.select("doc_id", "kept")
        .toPandas()
        .merge(query(medium_data, "FROM labels WHERE doc_id % 2"))
    )
    keep_rate = held_out.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.15


def test_job_matches_sql(spark, small_data):
    expected = (
        connect_duckdb(small_data)
        .sql(read_sql_statement("text_statistics"))
        .to_arrow_table()
    )
    assert_same_rows(
        jobs.line_quality(spark, small_data)
        .select("doc_id", *METRIC_COLUMNS)
        .toArrow(),
        expected,
    )
