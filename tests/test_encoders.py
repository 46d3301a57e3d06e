import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, when

from foldwise.operators.checks import DataCheckError
from foldwise.operators.encoders.base import (
    FittedEncoders,
    encode_per_key,
    fit_encoders,
)
from foldwise.operators.encoders.categories import (
    CountEncoder,
    FrequencyTiers,
    LevelIndexer,
    OneHot,
)
from foldwise.operators.encoders.groups import GroupImputer, GroupStats
from foldwise.operators.encoders.numeric import (
    BoxCox,
    QuantileBinner,
    QuantileRangeFlagger,
    Standardizer,
    Winsorizer,
)
from foldwise.operators.encoders.targets import (
    ClassRateEncoder,
    MeanTargetEncoder,
    SkillEncoder,
    SmoothedTargetEncoder,
    TargetStatsEncoder,
)
from foldwise.storage import store
from tests.support import values


@pytest.fixture
def column(table):
    """Return a factory for DataFrames with a sequential ``id`` and the given values in column ``x``."""
    return lambda dtype, *inputs: table(f"id int, x {dtype}", *enumerate(inputs))


def fit_and_encode(encoder, df, *columns):
    return values(encoder.fit(df).transform(df), *columns, order="id")


def test_counts_are_zero_for_null_and_unseen_keys(column):
    fitted = CountEncoder("x", "n").fit(column("string", "a", "a", "b", None))
    assert values(fitted.transform(column("string", "a", "z", None)), "n") == [2, 0, 0]


def test_codes_follow_sorted_and_first_seen_order(column):
    df = column("int", 10, 9, 10, 100, None)
    assert fit_and_encode(
        LevelIndexer("x", "x", seen_by="id"), df, "x_code", "x_seen"
    ) == [
        (1, 0),
        (0, 1),
        (1, 0),
        (2, 2),
        (-1, -1),
    ]


def test_rare_and_unseen_values_encode_and_decode_as_pooled_level(column):
    indexer = LevelIndexer("x", "x", pool_below=2, pooled="rare")
    fitted = indexer.fit(column("string", "a", "a", "b", "c"))
    codes_df = fitted.transform(column("string", "a", "b", "new", None)).select(
        "id", "x_code"
    )
    assert values(
        indexer.decode(codes_df, fitted.states[0], "x_code"), "x_code", "x_level"
    ) == [
        (0, "a"),
        (1, "rare"),
        (1, "rare"),
        (-1, None),
    ]


def test_one_hot_encodes_unseen_values_as_zeros_and_rejects_high_cardinality(column):
    df = column("string", "b", "a")
    assert values(
        OneHot(["x"]).fit(df).transform(column("string", "b", "z", None)), "x=a", "x=b"
    ) == [(0, 1), (0, 0), (0, 0)]
    with pytest.raises(DataCheckError):
        OneHot(["x"], max_levels=1).fit(df)


def test_frequency_tiers_rank_distinct_keys_not_rows(column):
    flags = fit_and_encode(
        FrequencyTiers("x", "x", [25, 50]),
        column("string", *"aaaabbc"),
        "top_25_x",
        "top_50_x",
    )
    assert flags == [(1, 1)] * 4 + [(0, 1)] * 2 + [(0, 0)]


def test_imputer_strategies_and_sentinel_handling(column):
    numeric_df = column("double", 0.0, 2.0, 4.0)
    assert fit_and_encode(GroupImputer("x", sentinel=0.0), numeric_df, "x") == [3, 2, 4]
    assert fit_and_encode(
        GroupImputer("x", sentinel=0.0, count_sentinel=True), numeric_df, "x"
    ) == [2, 2, 4]
    assert (
        fit_and_encode(
            GroupImputer("x", strategy="median"), column("int", 1, 2, 3, 90, None), "x"
        )[-1]
        == 2.5
    )
    assert (
        fit_and_encode(
            GroupImputer("x", strategy="mode"), column("string", "b", "a", None), "x"
        )[-1]
        == "a"
    )


def test_quantile_encoders(column):
    df = column("int", 1, 2, 3, 4, 5, None)
    encoders = [
        QuantileBinner("x", "bin", 2),
        QuantileRangeFlagger({"x": (0.25, 1)}),
        Winsorizer({"x": (None, 0.875)}),
    ]
    assert values(fit_encoders(encoders, df).transform(df), "bin", "in_box", "x") == [
        (0, False, 1),
        (0, False, 2),
        (0, True, 3),
        (1, True, 4),
        (1, False, 4.5),
        (None, False, None),
    ]


def test_standardizer_computes_z_scores(column):
    assert fit_and_encode(Standardizer(["x"]), column("int", 1, 3, None), "x_z") == [
        -1,
        1,
        None,
    ]
    assert fit_and_encode(
        Standardizer(["x"], ddof=1), column("int", 1, 2, 3), "x_z"
    ) == [-1, 0, 1]
    assert fit_and_encode(
        Standardizer(["x"]), column("double", 0.1, 0.1, 0.1), "x_z"
    ) == [0, 0, 0]


def test_box_cox_finds_maximum_likelihood_power(column):
    x = np.random.default_rng(0).gamma(2, 900, 200).round() + 1
    powers = np.linspace(-5, 5, 50_000)[:, None]
    log_likelihood = (powers[:, 0] - 1) * np.log(x).sum() - len(x) / 2 * np.log(
        (x**powers / powers).var(axis=1)
    )
    assert BoxCox("x", "y").learn(
        column("double", *x, 0.0, -1.0, None)
    ) == pytest.approx(powers[log_likelihood.argmax(), 0], abs=5e-4)
    assert (
        fit_and_encode(BoxCox("x", "y"), column("int", 5, 5, 0), "fitted_power", "y")
        == [(None, None)] * 3
    )


def test_smoothing_weights_prior_and_group_mean_equally_at_midpoint(table):
    rows = [("a", "high")] * 4 + [("a", "low")] + [("b", "low")] * 15
    fitted = SmoothedTargetEncoder("key", "label", ["high"], "mean").fit(
        table("key string, label string", *rows)
    )
    assert values(
        fitted.transform(table("key string", "a", "unseen")), "mean_high"
    ) == pytest.approx([0.5, 0.2])


def test_class_rates_are_computed_out_of_fold(table):
    df = table(
        "id int, key int, fold int, label string",
        (0, 1, 0, "hi"),
        (1, 1, 1, "lo"),
        (2, 1, 1, "hi"),
        (3, 1, None, None),
    )
    assert fit_and_encode(
        ClassRateEncoder("key", "label", ["hi"], "rate", fold="fold"), df, "rate_hi"
    ) == [0.5, 1, 1, 2 / 3]
    with pytest.raises(PySparkException, match="fold must lie between 0 and 0"):
        ClassRateEncoder("key", "label", ["hi"], "rate", fold="fold", n_folds=1).fit(df)


def test_labels_do_not_leak_into_their_own_fold(spark):
    df = spark.range(60).selectExpr(
        "id", "id % 4 AS key", "INT(id % 5) AS fold", "id % 3 AS label"
    )
    relabelled_df = df.withColumn(
        "label", when(col("fold") == 0, 1).otherwise(col("label"))
    )
    encoders = [
        ClassRateEncoder("key", "label", [1], "rate", fold="fold"),
        TargetStatsEncoder("key", "label", "label", "fold"),
        SkillEncoder("key", "label", [1, 2], "key", [1, 2], min_count=5, fold="fold"),
    ]
    before, after = (
        fit_encoders(encoders, input_df)
        .transform(input_df)
        .drop("label")
        .toPandas()
        .set_index("id")
        for input_df in (df, relabelled_df)
    )
    is_unchanged = (before.sort_index() == after.sort_index()).all(axis=1)
    assert list(is_unchanged) == [row_id % 5 == 0 for row_id in range(60)]


def test_noise_is_applied_only_to_training_rows(table):
    df = table(
        "id int, key int, fold int, label int",
        (0, 1, 0, 1),
        (1, 1, 1, 1),
        (2, 1, None, None),
    )
    encoded = fit_and_encode(
        SmoothedTargetEncoder(
            "key", "label", [1], "mean", noise=0.01, noise_id="id", fold="fold"
        ),
        df,
        "mean_1",
    )
    assert all(0 < abs(value - 1) <= 0.01 for value in encoded[:2]) and encoded[
        2
    ] == pytest.approx(1)


def test_target_encoders_return_null_when_all_labels_are_null(table):
    df = table("id int, key string, label string", (0, "a", None))
    encoders = [
        SmoothedTargetEncoder("key", "label", ["hi"], "mean"),
        SkillEncoder("key", "label", ["hi"], "key", [2]),
    ]
    assert values(
        fit_encoders(encoders, df).transform(df), "mean_hi", "key_labelled", "key_skill"
    ) == [(None, 0, None)]


def test_target_and_group_statistics(table):
    df = table(
        "id int, key int, y double",
        *[(row_id, 1, 10.0 * row_id) for row_id in (1, 2, 3, 4)],
        (5, 2, None),
    )
    target_encoder = TargetStatsEncoder("key", "y", "y")
    assert fit_and_encode(target_encoder, df, *target_encoder.outputs)[-2:] == [
        (4, 10, 40, 25, 17.5, 32.5),
        (0,) * 6,
    ]
    group_encoder = GroupStats("key", {"y": ["sum", "median"]}, "of")
    assert fit_and_encode(group_encoder, df, "of_count", "of_y_sum", "of_y_median")[
        -2:
    ] == [(4, 100, 25), (1, None, None)]


def test_encode_per_key_matches_fit_and_transform(spark):
    df = spark.range(40).selectExpr(
        "id",
        "nullif(id % 3, 0) AS key",
        "id % 7 AS other",
        "INT(id % 5) AS fold",
        "id % 2 AS label",
    )
    encoders = [
        CountEncoder("key", "n"),
        ClassRateEncoder("key", "label", [1], "rate", fold="fold"),
        CountEncoder("other", "m"),
    ]
    assert values(encode_per_key(encoders, df, "fold")) == values(
        fit_encoders(encoders, df).transform(df)
    )


def test_encoders_save_and_load_standalone_and_in_pipeline(spark, column, tmp_path):
    df = column("double", 1.0, 1.0, 5.0)
    encoders = [CountEncoder("x", "n"), Standardizer(["x"])]
    expected = values(
        fit_encoders(encoders, df, keep_in=str(tmp_path / "alone")).transform(df)
    )
    assert (
        values(FittedEncoders.load_from(spark, str(tmp_path / "alone")).transform(df))
        == expected
    )
    Pipeline(stages=encoders).fit(df).save(str(tmp_path / "pipeline"))
    assert (
        values(PipelineModel.load(str(tmp_path / "pipeline")).transform(df)) == expected
    )


def test_target_means_are_computed_out_of_fold(table):
    rows = [
        ("a", 0, 1.0),
        ("a", 1, 4.0),
        ("b", 0, 7.0),
        ("a", None, None),
        (None, None, None),
    ]
    df = table(
        "id int, key string, fold int, y double",
        *[(row_id, *row) for row_id, row in enumerate(rows)],
    )
    assert fit_and_encode(
        MeanTargetEncoder("key", "y", "mean", 1, "fold", 2), df, "mean"
    ) == [4, 2.5, 4, 3, 4]
