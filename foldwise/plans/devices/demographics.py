"""Jobs that predict the gender and age group of a device's owner."""

import dataclasses
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, posexplode

from foldwise.concurrency import map_concurrently, run_concurrently
from foldwise.functions.columns import index_to_level, level_to_index
from foldwise.functions.numbers import is_divisible
from foldwise.learning.explaining import coefficient_table
from foldwise.learning.learners import Logistic, OneVsRest
from foldwise.learning.matrices import (
    LABEL_COL,
    store_with_sparse_features,
    with_class_label,
)
from foldwise.learning.models import predict
from foldwise.learning.sparse_network import SparseNetwork
from foldwise.learning.training import (
    HOLDOUT,
    SPLIT_COL,
    TEST,
    PhaseModels,
    prepare_training_data,
    with_split,
)
from foldwise.learning.validation import cross_validate
from foldwise.operators.bags import FeatureBags, build_feature_bags
from foldwise.operators.checks import collect_distinct_values
from foldwise.operators.joins import drop_null_rows
from foldwise.operators.metrics import MIN_PROBABILITY, log_loss, row_log_loss
from foldwise.operators.reshape import union_all
from foldwise.operators.sampling import round_robin_folds
from foldwise.plans import job
from foldwise.plans.devices.bags import (
    DEVICE_ID,
    DEMO_GROUP,
    read_phones_and_attributes,
)
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import create_small_table
from foldwise.storage import cached

MAX_GROUPS = 1_000
TYPICAL_BAG_SIZE = 100

GROUP_MODEL = Logistic(c=0.02)
GROUP_NETWORK = SparseNetwork(hidden=(150, 50))
COEFFICIENT_SCHEMA = (
    f"family string, {DEMO_GROUP} string, feature string, feature_index int, coefficient double, intercept double,"
    " place int, holdout_log_loss double"
)


def _build_model_input(
    phones: DataFrame, bags: FeatureBags, groups: list[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the model input per device and the ``groups`` that its label indexes into (all groups by default)."""
    groups = groups or collect_distinct_values(phones, DEMO_GROUP, MAX_GROUPS)
    devices = bags.rows.join(phones.select(DEVICE_ID, DEMO_GROUP), DEVICE_ID)
    dataset = store_with_sparse_features(
        devices, [DEVICE_ID, DEMO_GROUP], max(bags.width, 1), "indices"
    )
    dataset = with_class_label(dataset, level_to_index(DEMO_GROUP, groups), len(groups))
    return with_split(dataset, DEMO_GROUP, _is_holdout()), groups


def _is_holdout() -> Column:
    return is_divisible(DEVICE_ID, 5)


def _publish_predictions(
    scored: DataFrame, groups: Sequence[str], writer: OutputWriter
) -> DataFrame:
    """Report the holdout log loss, export the test predictions, and return one row per device and group."""
    scored = writer.table(
        "predictions", scored.select(DEVICE_ID, SPLIT_COL, LABEL_COL, "prediction")
    )
    run_concurrently(
        writer.spark,
        lambda: writer.report(
            "holdout",
            HOLDOUT.scored(scored).agg(
                log_loss(LABEL_COL, "prediction").alias("log_loss")
            ),
        ),
        lambda: writer.class_probabilities_csv(
            "submission", TEST.scored(scored), DEVICE_ID, "prediction", groups
        ),
    )
    exploded = scored.select(
        DEVICE_ID, SPLIT_COL, posexplode("prediction").alias("position", "probability")
    )
    return exploded.select(
        DEVICE_ID,
        index_to_level("position", groups).alias(DEMO_GROUP),
        SPLIT_COL,
        "probability",
    )


@job
def device_group_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logistic: Logistic = GROUP_MODEL,
) -> DataFrame:
    """Predict the probability of each gender and age group from phone and app logs using logistic regression."""
    writer = OutputWriter(spark, "device_group_logistic", output_dir)
    phones, attributes = read_phones_and_attributes(spark, data_dir)
    dataset, groups = _build_model_input(
        phones,
        build_feature_bags(
            phones.select(DEVICE_ID), attributes, writer.path("numbering")
        ),
    )
    models = PhaseModels.fit(
        {"prediction": logistic},
        prepare_training_data(dataset, DEVICE_ID, cells_per_row=TYPICAL_BAG_SIZE),
    )
    return _publish_predictions(models.score(dataset), groups, writer)


@job
def device_group_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logistic: Logistic = GROUP_MODEL,
) -> DataFrame:
    """Return the per-group brand, phone, app and label coefficients of a multinomial and a one-vs-rest model.

    Both models are trained on labelled devices whose id is not divisible by 5, and are saved next to the
    feature index. The coefficients and the holdout log loss are computed from the saved models.
    The result is empty if the training data has fewer than two groups.
    """
    writer = OutputWriter(spark, "device_group_coefficients", output_dir)
    phones, attributes = read_phones_and_attributes(spark, data_dir)
    groups = collect_distinct_values(
        phones.filter(~_is_holdout()), DEMO_GROUP, MAX_GROUPS
    )
    empty_df = create_small_table(spark, [], COEFFICIENT_SCHEMA)
    if len(groups) < 2:
        return empty_df
    writer.report_figures("groups", {"groups": groups})
    bags = build_feature_bags(
        phones.select(DEVICE_ID), attributes, writer.path("numbering")
    )
    dataset, _ = _build_model_input(phones, bags, groups)
    train_df = prepare_training_data(
        HOLDOUT.training(dataset), DEVICE_ID, cells_per_row=TYPICAL_BAG_SIZE
    )
    learners = {
        "multinomial": dataclasses.replace(logistic, multinomial=True),
        "one_vs_rest": OneVsRest(logistic),
    }
    # Groups not seen in training are scored with the minimum probability.
    loss = avg(
        coalesce(row_log_loss(LABEL_COL, "prediction"), lit(-math.log(MIN_PROBABILITY)))
    )

    def fit_coefficients(family: str) -> DataFrame:
        model = writer.model(f"models/{family}", learners[family].fit(train_df))
        holdout_loss = lit(
            predict(model, HOLDOUT.scored(dataset)).agg(loss).first()[0]
        ).cast("double")
        return (
            coefficient_table(
                model, bags.numbering.withColumnRenamed("index", "slot"), groups
            )
            .withColumns({"family": lit(family), "holdout_log_loss": holdout_loss})
            .withColumnsRenamed({"class_name": DEMO_GROUP, "slot": "feature_index"})
        )

    with cached(train_df):
        return writer.table(
            "coefficients",
            union_all(map_concurrently(spark, fit_coefficients, learners)).select(
                *empty_df.columns
            ),
        )


@job
def device_penalty_search(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
    n_folds: int = 5,
) -> DataFrame:
    """Tune the regularization parameter ``c`` by log loss using stratified cross-validation."""
    phones, attributes = read_phones_and_attributes(spark, data_dir)
    (dataset, _), folds = run_concurrently(
        spark,
        lambda: _build_model_input(
            phones, build_feature_bags(phones.select(DEVICE_ID), attributes)
        ),
        lambda: round_robin_folds(
            drop_null_rows(phones, DEMO_GROUP).select(DEVICE_ID, DEMO_GROUP),
            [DEVICE_ID],
            n_folds,
            stratify=DEMO_GROUP,
        ),
    )
    train_df = prepare_training_data(
        dataset.join(folds.drop(DEMO_GROUP), DEVICE_ID),
        DEVICE_ID,
        cells_per_row=TYPICAL_BAG_SIZE,
    )
    results = cross_validate(
        {c: Logistic(c) for c in penalties}, train_df, log_loss(LABEL_COL, "prediction")
    )
    best_c = min(results, key=lambda c: (results[c].pooled, c))
    return create_small_table(
        spark,
        [
            (c, *fold, result.pooled, c == best_c)
            for c, result in results.items()
            for fold in zip(result.folds, result.sizes, result.scores)
        ],
        "c double, fold int, n_devices bigint, log_loss double, pooled_log_loss double, is_best boolean",
    )


@job
def device_group_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: SparseNetwork = GROUP_NETWORK,
) -> DataFrame:
    """Predict gender and age groups with a feed-forward network on phones, apps and app categories.

    Each feature has its own input unit, so the weights grow with the feature vocabulary and must fit in one
    process. Compute cost scales only with the number of nonzero features.
    """
    writer = OutputWriter(spark, "device_group_network", output_dir)
    phones, attributes = read_phones_and_attributes(
        spark, data_dir, model="device_model", label="category"
    )
    dataset, groups = _build_model_input(
        phones,
        build_feature_bags(
            phones.select(DEVICE_ID), attributes, writer.path("numbering")
        ),
    )
    model = network.fit(
        prepare_training_data(
            HOLDOUT.training(dataset), DEVICE_ID, cells_per_row=TYPICAL_BAG_SIZE
        )
    )
    return _publish_predictions(
        predict(model, dataset.filter(col(SPLIT_COL) != "train")), groups, writer
    )
