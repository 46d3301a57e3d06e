"""Tests for named sparse features, the models trained on them, and univariate feature selection."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import expr

from foldwise.functions.vectors import feature_levels, feature_names
from foldwise.learning import learners
from foldwise.learning.matrices import (
    SparseFeatures,
    TermCounts,
    TreeFeatures,
    with_array_features,
    with_regression_label,
)
from foldwise.learning.models import predict
from foldwise.operators.encoders.base import FittedEncoders, fit_encoders
from foldwise.operators.metrics import accuracy
from foldwise.operators.selection import (
    column_moments,
    score_moments,
    select_percentile,
    vector_moments,
)
from foldwise.plans.devices.demographics import device_group_coefficients
from foldwise.sources.tables import read_table
from tests.support import reference_f_and_chi2, read_rows, values, write_rows


def test_sparse_features_are_ordered_numeric_categorical_term_and_reused_for_new_rows(
    spark, table, tmp_path
):
    schema = "id int, x double, name string, words map<string, int>"
    train_df = table(
        schema,
        (0, 0.0, "b", [("z", 2), ("a", 1)]),
        (1, None, "", None),
        (2, 2.5, None, [("a", 0)]),
    )
    fit_encoders(
        [SparseFeatures("id", ["x"], ["name"], "words", -1, named=True)],
        train_df,
        str(tmp_path),
    )
    loaded_encoders = FittedEncoders.load_from(spark, str(tmp_path))
    assert values(loaded_encoders.states[0], "name") == [
        "x",
        "name=",
        "name=b",
        "term:a",
        "term:z",
    ]
    assert values(
        loaded_encoders.transform(
            train_df.union(table(schema, (3, 0.0, "new", [("new", 1)])))
        )
    ) == [
        (0, ["name=b", "term:a", "term:z"], SparseVector(5, {2: 1, 3: 1, 4: 2})),
        (1, ["x", "name="], SparseVector(5, {0: -1, 1: 1})),
        (2, ["x"], SparseVector(5, {0: 2.5})),
        (3, [], SparseVector(5, {})),
    ]


def test_term_counts_are_appended_to_named_features(table):
    schema = "id int, kind string, terms array<string>, n array<int>"
    df = table(schema, (0, "k", ["c", "?", "a"], [3, 2, 1]), (1, None, None, None))
    encoded_df = fit_encoders(
        [TreeFeatures(["id"], ["kind"]), TermCounts("terms", "n", "abc")], df
    ).transform(df)
    assert [list(vector.toArray()) for vector in values(encoded_df, "features")] == [
        [0, 1, 1, 0, 3],
        [1, 0, 0, 0, 0],
    ]
    assert feature_names(encoded_df) == ["id", "kind", "term:a", "term:b", "term:c"]
    assert feature_levels(encoded_df) == {"kind": 2}


def test_tree_features_support_high_cardinality_categoricals(spark):
    df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "id", "string(id % 1500) shop", "string(id % 2) kind"
    )
    encoded_df = (
        TreeFeatures([], ["shop", "kind"]).fit(df.where("shop <> '7'")).transform(df)
    )
    codes = {
        level: code
        for code, level in enumerate(sorted({*map(str, range(1500))} - {"7"}), 1)
    }
    expected = [
        [codes.get(str(row_id % 1500), 0), row_id % 2 + 1] for row_id in range(3000)
    ]
    assert [list(vector) for vector in values(encoded_df, "features")] == expected

    # A single categorical split can separate any subset of levels, even with fewer rows than levels.
    for train_df in (encoded_df, encoded_df.where("id < 40")):
        scored_df = predict(
            learners.DecisionTree(depth=1).fit(
                with_regression_label(train_df, expr("pmod(hash(shop), 2)"))
            ),
            train_df,
        )
        assert scored_df.where("prediction <> pmod(hash(shop), 2)").isEmpty()


def test_device_coefficients_rank_predictive_apps_first_and_minimise_loss(
    spark, tmp_path
):
    groups = ["F23-", "M23-26", "M39+"]
    labels = {device_id: groups[device_id % 3] for device_id in range(1, 120)} | {
        120: "only held out",
        121: None,
    }
    device_apps = [
        (device_id, app_id)
        for device_id in labels
        for app_id in (device_id % 3, 10 + device_id % 7)
    ]
    devices = [
        {"line_no": n, "device_id": n, "phone_brand": "b", "demo_group": group}
        for n, group in labels.items()
    ]
    write_rows(tmp_path, "devices", devices)
    write_rows(
        tmp_path,
        "device_events",
        [{"event_id": device_id, "device_id": device_id} for device_id in labels],
    )
    write_rows(
        tmp_path,
        "app_events",
        [
            {"event_id": device_id, "app_id": app_id}
            for device_id, app_id in device_apps
        ],
    )
    result_pdf = device_group_coefficients(
        spark, write_rows(tmp_path, "app_labels", [])
    ).toPandas()
    top_features = (
        result_pdf[result_pdf.place == 1].groupby("demo_group").feature.agg(list)
    )
    assert top_features.to_dict() == {
        group: [f"app:{app_id}"] * 2 for app_id, group in enumerate(groups)
    }

    app_counts = pd.crosstab(*np.array(device_apps).T).add_prefix("app:")
    y_true = pd.get_dummies(pd.Series(labels))[groups]
    holdout_mask = app_counts.index % 5 == 0
    train_mask = ~holdout_mask & y_true.any(axis=1)
    for family, family_pdf in result_pdf.groupby("family"):
        weights = family_pdf.pivot(
            index="feature", columns="demo_group", values="coefficient"
        )
        x = app_counts.reindex(columns=weights.index, fill_value=1)
        odds = np.exp(x @ weights + family_pdf.groupby("demo_group").intercept.first())
        probs = (
            odds.div(odds.sum(axis=1), axis=0)
            if family == "multinomial"
            else odds / (1 + odds)
        )
        assert np.allclose(
            0.02 * x[train_mask].T @ (probs - y_true)[train_mask].astype(float)
            + weights,
            0,
            atol=1e-3,
        )
        true_class_probs = (
            (probs.div(probs.sum(axis=1), axis=0) * y_true)[holdout_mask]
            .sum(axis=1)
            .astype(float)
            .clip(1e-15)
        )
        assert np.allclose(
            family_pdf.holdout_log_loss, -np.log(true_class_probs).mean()
        )

    write_rows(
        tmp_path,
        "devices",
        [device for device in devices if device["device_id"] % 3 == 0],
    )
    assert device_group_coefficients(spark, str(tmp_path)).isEmpty()


def test_f_and_chi2_scores_match_reference_for_dense_and_sparse_vectors(
    spark, table, small_data
):
    embeddings_df = read_table(spark, small_data, "embeddings").selectExpr(
        "embedding", "label AS kind"
    )
    slots_df = table(
        "slot int, name string", *[(slot, f"{slot:02d}") for slot in range(64)]
    )
    scores_df = score_moments(
        vector_moments(
            with_array_features(embeddings_df, "embedding", 64),
            "features",
            "kind",
            slots_df,
        )
    )
    embeddings_pdf = pd.DataFrame(read_rows(small_data, "embeddings"))
    expected = [
        reference_f_and_chi2(pd.Series(column), embeddings_pdf.label)
        for column in np.stack(embeddings_pdf.embedding).T
    ]
    assert np.allclose(
        np.array(values(scores_df, "f_value", "chi2"), float), expected, equal_nan=True
    )

    counts = np.random.default_rng(0).poisson(np.outer(np.arange(90) % 3, [0.2, 1.0]))
    records = [
        (n, n % 3, [(term, int(count)) for term, count in zip("ab", row) if count])
        for n, row in enumerate(counts)
    ]
    records = table(
        "id int, kind int, words map<string, int>", *records, (90, None, [("a", 99)])
    )
    fitted_encoder = SparseFeatures("id", counts="words").fit(records)
    scores_df = score_moments(
        vector_moments(
            fitted_encoder.transform(records),
            "features",
            "kind",
            fitted_encoder.states[0],
        )
    )
    expected = [
        reference_f_and_chi2(pd.Series(column), pd.Series(np.arange(90) % 3))
        for column in counts.T
    ]
    assert np.allclose(values(scores_df, "f_value", "chi2"), expected)


def test_undefined_scores_are_null_and_never_selected(table):
    feature_cols = ["absent", "by_class", "constant", "one_class", "twin_a", "twin_b"]
    df = table(
        f"kind string, {', '.join(f'{name} double' for name in feature_cols)}",
        ("a", None, 1.0, 0.1, 1.0, -1.0, -1.0),
        ("a", None, 1.0, 0.1, 3.0, 1.0, 1.0),
        ("b", None, 4.0, 0.1, None, 3.0, 3.00000001),
        (None, 5.0, 9.0, 9.0, 9.0, 9.0, 9.0),
    )
    scores_df = score_moments(
        column_moments(df, feature_cols, "kind"), table("feature string", *feature_cols)
    )
    assert values(
        select_percentile(scores_df, "f_value", 33),
        "n_values",
        "f_value",
        "chi2",
        "selected",
    ) == [
        (0, None, None, False),
        (3, None, pytest.approx(3), False),
        (3, None, None, False),
        (2, None, 0, False),
        (3, pytest.approx(3), None, True),
        (3, pytest.approx(3), None, False),
    ]
    assert sum(values(select_percentile(scores_df, "f_value", 100), "selected")) == 2
