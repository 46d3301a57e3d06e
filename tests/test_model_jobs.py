"""End-to-end tests that each model job scores and exports the expected rows and beats a baseline on holdout data."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldwise.plans import get_named_sql
from foldwise.plans.devices import activities, demographics
from foldwise.plans.images import classifiers
from foldwise.plans.outlets import models as outlets
from foldwise.plans.questions.duplicates import duplicate_question_model
from foldwise.plans.shop import monthly_series
from tests.support import (
    assert_same_rows,
    read_csv_export,
    plans_that_scale,
    query,
    read_json_report,
    reference_roc_auc,
    root_mean_square,
    values,
)

CLASSES = ["low", "medium", "high"]


def limit_rounds(boosting, rounds=3):
    """Cap the number of boosting rounds. A low cap exercises the same search logic as a high one."""
    return replace(boosting, rounds=rounds)


@pytest.fixture
def run(spark, medium_data):
    def run_job(job, **options) -> pd.DataFrame:
        with plans_that_scale(spark):
            return job(spark, medium_data, **options).toPandas()

    return run_job


@pytest.fixture
def holdout_of(run, medium_data, tmp_path):
    """Run a job, validate its splits against SQL selecting ``label`` and ``held_out``, and return the holdout rows."""

    def run_job(
        job, labels_sql: str, submission="submission", **options
    ) -> pd.DataFrame:
        scored = run(job, output_dir=str(tmp_path), **options)
        labels = query(medium_data, labels_sql)
        rows = scored[scored.split != "train"].merge(
            labels[labels.label.isna() | labels.held_out], how="outer", validate="1:1"
        )
        assert (
            list(rows.split) == list(np.where(rows.label.isna(), "test", "holdout"))
            and rows.held_out.notna().all()
        )
        assert (
            len(read_csv_export(tmp_path / submission).dropna())
            == labels.label.isna().sum()
        )
        return rows[rows.split == "holdout"]

    return run_job


LOAN_LABELS_SQL = """SELECT loan_id, (loan_status = 'Y')::INT AS label, loan_id[-1] IN ('0', '5') AS held_out
    FROM loan_applications"""


def test_outlet_sales(holdout_of):
    labels_sql = """SELECT item_identifier, outlet_identifier, item_outlet_sales AS label,
        item_identifier[-1] IN ('0', '5') AS held_out FROM outlet_products"""
    rows = holdout_of(
        outlets.outlet_sales_models, labels_sql, submission="submission_forest"
    )
    for name in ("linear", "ridge", "tree", "forest"):
        assert root_mean_square(rows[name] - rows.label) < 0.75 * root_mean_square(
            rows.baseline - rows.label
        )


def test_outlet_cross_validation(run, medium_data):
    cv_results = run(outlets.outlet_sales_cross_validation, n_folds=3).set_index(
        "model_name"
    )
    sales = query(
        medium_data, "FROM outlet_products ORDER BY item_identifier, outlet_identifier"
    ).item_outlet_sales.dropna()
    fold_ids = 3 * np.arange(len(sales)) // len(sales)
    expected = [
        root_mean_square(sales[fold_ids == fold] - sales[fold_ids != fold].mean())
        for fold in range(3)
    ]
    assert list(cv_results.loc["baseline"].sort_values("fold").rmse) == pytest.approx(
        expected
    )
    assert (cv_results.drop("baseline").rmse_mean < 0.85 * np.mean(expected)).all()


def test_list_price_is_a_top_feature_for_outlet_sales(run):
    features = run(outlets.outlet_feature_importance).set_index("feature")
    assert features.importance.sum() == pytest.approx(1)
    assert features.coefficient["item_mrp"] > 0 and features.place["item_mrp"] <= 3


def test_monthly_forecasts_beat_training_mean(run, medium_data):
    months = query(medium_data, get_named_sql("monthly_series_detrend")).astype(
        {"month_start": str}
    )
    months = months.merge(
        run(monthly_series.monthly_series_forecast).astype({"month_start": str}),
        how="outer",
    )
    for _, store in months.groupby("store_id"):
        test = store[store.forecast.notna()]
        train = store[store.forecast.isna()]
        assert test.step.min() == len(train) == len(store) * 110 // 144
        assert root_mean_square(test.forecast - test.n) < root_mean_square(
            train.n.mean() - test.n
        )
        assert np.allclose(
            test.r2,
            1 - root_mean_square(test.forecast - test.n) ** 2 / test.n.var(ddof=0),
        )


DEAL_LABELS_SQL = "SELECT deal_id, ln(1 + price_doc) AS label, deal_id % 5 = 0 AS held_out FROM flat_deals"


def assert_beats_mean_baseline(rows: pd.DataFrame) -> None:
    assert (
        root_mean_square(np.log1p(rows.predicted_price) - rows.label) < rows.label.std()
    )


LISTING_LABELS_SQL = "SELECT listing_id, interest_level AS label, listing_id % 5 = 0 AS held_out FROM listings"


def assert_beats_class_prior_baseline(
    probabilities: pd.DataFrame, labels: pd.Series
) -> None:
    assert np.allclose(probabilities.sum(axis=1), 1)
    true_class_probs = [
        row[label]
        for (_, row), label in zip(probabilities.iterrows(), labels, strict=True)
    ]
    assert (
        np.log(true_class_probs).mean()
        > np.log(labels.map(labels.value_counts(normalize=True))).mean()
    )


@pytest.mark.parametrize(
    "job", [demographics.device_group_logistic, demographics.device_group_network]
)
def test_device_groups(run, medium_data, tmp_path, job):
    labels = (
        query(medium_data, get_named_sql("phones")).set_index("device_id").demo_group
    )
    pivoted = run(job, output_dir=str(tmp_path)).pivot(
        index=["split", "device_id"], columns="demo_group", values="probability"
    )
    assert np.allclose(pivoted.sum(axis=1), 1) and list(pivoted.columns) == sorted(
        labels.dropna().unique()
    )
    assert (
        set(pivoted.loc["test"].index)
        == set(read_csv_export(tmp_path / "submission").device_id)
        == set(labels.index[labels.isna()])
    )
    actual = labels[labels.notna() & (labels.index % 5 == 0)].sort_index()
    assert (pivoted.loc["holdout"].idxmax(axis=1) == actual).mean() > (
        actual == labels.mode()[0]
    ).mean()


def test_device_penalty_search(run):
    cv_results = run(
        demographics.device_penalty_search, penalties=[0.0001, 0.1], n_folds=2
    )
    assert set(cv_results.c[cv_results.is_best]) == {0.1}
    for _, candidate in cv_results.groupby("c"):
        assert np.allclose(
            candidate.pooled_log_loss,
            np.average(candidate.log_loss, weights=candidate.n_devices),
        )


def test_activity_outcomes(holdout_of):
    labels_sql = """SELECT event_id, app_id, max(is_active)::INT AS label, device_id % 5 = 0 AS held_out
        FROM app_events JOIN device_events USING (event_id) GROUP BY ALL"""
    rows = holdout_of(activities.activity_outcome_model, labels_sql)
    assert reference_roc_auc(rows.label, rows.outcome) > 0.62


def test_duplicate_question_scores_are_symmetric(holdout_of):
    labels_sql = """SELECT pair_id, list_sort([question1, question2])::VARCHAR AS texts, is_duplicate AS label,
        pair_id % 10 = 0 AS held_out FROM question_pairs"""
    rows = holdout_of(duplicate_question_model, labels_sql)
    assert reference_roc_auc(rows.label, rows.probability) > 0.8
    assert (rows.groupby("texts").probability.nunique() == 1).all()


@pytest.fixture(scope="module")
def last_two_months(medium_data) -> pd.DataFrame:
    sql = f"""SELECT ncodpers, fecha_dato::VARCHAR AS fecha_dato, held,
        coalesce(lag(held) OVER (PARTITION BY ncodpers ORDER BY fecha_dato), []) AS owned
        FROM ({get_named_sql('holdings')}) QUALIFY fecha_dato >= '2016-05-01'"""
    return query(medium_data, sql)


def top1_hit_rate(rows: pd.DataFrame) -> float:
    added_products = [set(row.held) - set(row.owned) for row in rows.itertuples()]
    return np.mean(
        [
            products[0] in added
            for products, added in zip(rows.products, added_products)
            if added
        ]
    )


def test_digit_classifier_learns_label_from_brightest_pixel(spark, table, tmp_path):
    rng = np.random.default_rng(0)
    digits = rng.integers(0, 10, 200)
    pixels = rng.integers(0, 100, (200, 12)) + 150 * np.eye(12, dtype=int)[digits]
    images = table(
        "image_id int, pixels array<int>, digit int",
        *zip(range(200), pixels.tolist(), digits),
    )
    scored = classifiers.classify_digits(spark, images, str(tmp_path))
    assert values(scored, "split") == ["train"] * 140 + ["val"] * 60
    assert read_json_report(tmp_path, "validation")[0]["accuracy"] > 0.9


def test_saved_classifier_head_reproduces_scores(spark, table, tmp_path):
    embeddings = np.random.default_rng(0).normal(size=(200, 4)).tolist()
    rows = [
        (image_id, vector, int(vector[0] > 0))
        for image_id, vector in enumerate(embeddings)
    ]
    images = table("image_id int, frozen array<double>, image_class int", *rows)
    scored = classifiers.train_feature_head(spark, images, str(tmp_path))
    assert (
        reference_roc_auc(
            *zip(*values(scored.where("split = 'val'"), "image_class", "probability"))
        )
        > 0.9
    )
    rescored = classifiers.score_feature_table(spark, images, str(tmp_path / "model"))
    assert values(rescored, "probability") == values(scored, "probability")
