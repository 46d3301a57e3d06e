"""Jobs that evaluate prediction files against ground-truth labels and compare them with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, lit, year

from foldwise.functions.columns import level_to_index
from foldwise.functions.numbers import replace_below
from foldwise.functions.scores import argmax
from foldwise.operators import metrics
from foldwise.operators.blending import (
    align_models,
    model_correlation,
    of_models,
    search_weights,
    weight_grid,
)
from foldwise.operators.joins import drop_null_rows
from foldwise.operators.reshape import union_all
from foldwise.plans import job
from foldwise.plans.listings.columns import (
    CLASSES,
    ID,
    INTEREST,
    read_listings,
    with_fold,
)
from foldwise.plans.submissions.files import (
    FILE_NAME_COLUMN,
    INTEREST_PREFIX,
    PRICE_PREFIX,
    read_distinct_submissions,
    read_submissions,
)
from foldwise.sources.tables import read_table, create_small_table
from foldwise.storage import store

WEIGHT_SEARCH_FILES = {
    "w_a": "interest_a.csv",
    "w_b": "interest_b.csv",
    "w_c": "interest_c.csv",
    "w_d": "interest_d.csv",
}


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = with_fold(drop_null_rows(read_listings(spark, data_dir), INTEREST))
    return labelled.select(ID, "fold", level_to_index(INTEREST, CLASSES).alias("label"))


@job
def submission_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each class-probability file by accuracy, log loss, class-balanced log loss and ROC AUC for ``high``."""
    predictions = drop_null_rows(
        read_distinct_submissions(spark, data_dir, INTEREST_PREFIX, ID, CLASSES),
        CLASSES,
    )
    scored = store(
        predictions.join(_read_labels(spark, data_dir), ID).select(
            FILE_NAME_COLUMN, "label", *CLASSES
        )
    )
    probabilities = array(*CLASSES)
    summary = scored.groupBy(FILE_NAME_COLUMN).agg(
        count("*").alias("n_scored"),
        metrics.accuracy("label", argmax(probabilities)).alias("accuracy"),
        metrics.log_loss("label", probabilities).alias("log_loss"),
        metrics.balanced_log_loss("label", probabilities, len(CLASSES)).alias(
            "balanced_log_loss"
        ),
    )
    auc_by_file = metrics.roc_auc(
        scored, col("label") == CLASSES.index("high"), "high", by=FILE_NAME_COLUMN
    )
    return summary.join(
        auc_by_file.select(FILE_NAME_COLUMN, col("auc").alias("auc_high")),
        FILE_NAME_COLUMN,
    )


@job
def submission_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each price file by RMSE, RMSLE and R squared, per year and overall."""
    deals = read_table(spark, data_dir, "flat_deals").filter(col("price_doc") >= 0)
    actuals = deals.select(
        "deal_id", year("deal_date").alias("year"), col("price_doc").alias("actual")
    )
    predictions = read_distinct_submissions(
        spark, data_dir, PRICE_PREFIX, "deal_id", ["price_doc"]
    )
    scored = drop_null_rows(predictions, "price_doc").join(actuals, "deal_id")
    predicted_price = replace_below("price_doc", 0, 1.0)
    return (
        scored.groupingSets(
            [[FILE_NAME_COLUMN, "year"], [FILE_NAME_COLUMN]], FILE_NAME_COLUMN, "year"
        )
        .agg(
            coalesce(col("year").cast("string"), lit("all")).alias("deal_year"),
            count("*").alias("n_scored"),
            metrics.rmse("actual", predicted_price).alias("rmse"),
            metrics.rmsle("actual", predicted_price).alias("rmsle"),
            metrics.r_squared("actual", predicted_price).alias("r2"),
        )
        .drop("year")
    )


@job
def submission_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between prediction files of the same type, to select diverse models for a blend."""
    submissions = read_submissions(spark, data_dir)
    submission_types = [
        (INTEREST_PREFIX, ID, CLASSES),
        (PRICE_PREFIX, "deal_id", ["price_doc"]),
    ]
    correlations = [
        model_correlation(
            submissions.filter(col(FILE_NAME_COLUMN).startswith(prefix)),
            key,
            FILE_NAME_COLUMN,
            value_columns,
        )
        for prefix, key, value_columns in submission_types
    ]
    return union_all(correlations).withColumnsRenamed(
        {"model_a": "file_a", "model_b": "file_b"}
    )


@job
def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search blend weights of 1 or 2 for four probability files, ranked by mean accuracy across folds."""
    files = list(WEIGHT_SEARCH_FILES.values())
    columns_by_class = [of_models(name, files) for name in CLASSES]
    aligned = align_models(
        read_submissions(spark, data_dir), ID, FILE_NAME_COLUMN, files, CLASSES
    )
    labelled = aligned.join(_read_labels(spark, data_dir), ID)
    complete_rows = drop_null_rows(
        labelled, [name for names in columns_by_class for name in names]
    )
    # Safe to collect: there is only one row per weight combination.
    trials = search_weights(
        complete_rows,
        columns_by_class,
        "label",
        "fold",
        weight_grid([1, 2], len(files)),
    ).collect()
    trials.sort(key=lambda trial: (-round(trial.accuracy_mean, 12), trial.weights))
    return create_small_table(
        spark,
        [(*weights, *stats, rank) for rank, (weights, *stats) in enumerate(trials, 1)],
        "".join(f"{name} int, " for name in WEIGHT_SEARCH_FILES)
        + "n_listings bigint, accuracy_mean double, accuracy_std double, place int",
    )
