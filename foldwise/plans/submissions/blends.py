"""Jobs that blend multiple prediction files into one submission."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, array_min, col, get, isnotnull, lit

from foldwise.concurrency import map_concurrently, run_concurrently
from foldwise.functions import scores
from foldwise.functions.columns import alias_columns
from foldwise.functions.text import words
from foldwise.operators.blending import align_models, of_models
from foldwise.plans import job
from foldwise.plans.listings.columns import CLASSES
from foldwise.plans.submissions.files import FILE_NAME_COLUMN, read_submissions
from foldwise.sources.delimited import read_predictions
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import create_small_table
from foldwise.storage import store

AVERAGED_FILES = ("interest_a.csv", "interest_b.csv", "interest_c.csv")

# Log-space weights for a two-stage blend: blend the first two files, then blend the result with the third.
PRICE_BLEND_WEIGHTS = {
    "price_a.csv": 0.78 * 0.714,
    "price_b.csv": 0.78 * 0.286,
    "price_c.csv": 0.22,
}

PRODUCT_BLEND_WEIGHTS = {"products_a.csv": 1.2, "products_b.csv": 0.8}


@job
def average_probability_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] = AVERAGED_FILES,
) -> DataFrame:
    """Average the given class-probability files in ``input_dir``. A mean is null if any file is missing the value."""
    out = OutputWriter(spark, "average_probability_files", output_dir)
    schema = ", ".join(["listing_id bigint", *[f"{name} double" for name in CLASSES]])
    aligned = align_models(
        read_predictions(spark, input_dir, schema, files),
        "listing_id",
        FILE_NAME_COLUMN,
        files,
        CLASSES,
    )
    n_files = sum(
        col(presence_flag).cast("int") for presence_flag in of_models("listed", files)
    )
    means = {name: scores.weighted_mean(of_models(name, files)) for name in CLASSES}
    averaged = store(
        aligned.select("listing_id", n_files.alias("n_files"), *alias_columns(means))
    )
    run_concurrently(
        spark,
        lambda: out.report(
            "files",
            create_small_table(
                spark,
                [(len(files), list(files))],
                "n_averaged int, files array<string>",
            ),
        ),
        lambda: out.csv("average", averaged.drop("n_files")),
    )
    return averaged


@job
def price_submission_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = PRICE_BLEND_WEIGHTS,
) -> DataFrame:
    """Blend price files by arithmetic mean and by weighted geometric mean, and export both blends."""
    out = OutputWriter(spark, "price_submission_blend", output_dir)
    price_columns = of_models("price_doc", list(weights))
    blends = {
        "mean_price": scores.weighted_mean(price_columns),
        "geometric_price": scores.geometric_mean(price_columns, list(weights.values())),
    }
    aligned = align_models(
        read_submissions(spark, data_dir),
        "deal_id",
        FILE_NAME_COLUMN,
        list(weights),
        ["price_doc"],
    )
    blended = store(aligned.select("deal_id", *alias_columns(blends)))
    map_concurrently(
        spark,
        lambda name: out.csv(
            name, blended.select("deal_id", col(name).alias("price_doc"))
        ),
        blends,
    )
    return blended


@job
def recommendation_rank_fusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Mapping[str, float] = PRODUCT_BLEND_WEIGHTS,
    k: int = 7,
) -> DataFrame:
    """Combine ranked product lists from multiple files into one list per customer using weighted rank fusion.

    Customers missing from any file are excluded and exported to ``set_aside``, along with the files they appear in.
    """
    out = OutputWriter(spark, "recommendation_rank_fusion", output_dir)
    files = list(weights)
    ranking_columns = of_models("added_products", files)
    presence_flags = array(*of_models("listed", files))
    aligned = align_models(
        read_submissions(spark, data_dir),
        "ncodpers",
        FILE_NAME_COLUMN,
        files,
        ["added_products"],
    )
    customers = store(
        aligned.fillna("", ranking_columns)
        .withColumns({name: words(name) for name in ranking_columns})
        .select(
            "ncodpers",
            array_min(presence_flags).alias("complete"),
            array_join(
                F.filter(lit(files), lambda _, index: get(presence_flags, index)), " "
            ).alias("listed_in"),
            array_join(
                scores.fuse_rankings(ranking_columns, list(weights.values()), k), " "
            ).alias("added_products"),
        )
    )
    fused = customers.filter("complete").select("ncodpers", "added_products")
    run_concurrently(
        spark,
        lambda: out.csv("fused", fused),
        lambda: out.csv(
            "set_aside",
            customers.filter("NOT complete").select("ncodpers", "listed_in"),
        ),
    )
    return fused


@job
def confident_class_snap(
    spark: SparkSession,
    data_dir: str,
    file: str = "interest_d.csv",
    threshold: float = 0.9,
) -> DataFrame:
    """Predict each listing's class from a probability file, and convert high-confidence rows to one-hot probabilities."""
    submission = read_submissions(spark, data_dir).filter(
        (col(FILE_NAME_COLUMN) == file) & isnotnull("listing_id")
    )
    raw_probabilities = array(*CLASSES)
    predictions = (
        submission.select("listing_id", *CLASSES)
        .distinct()
        .select(
            "listing_id",
            scores.harden_confident_probabilities(raw_probabilities, threshold).alias(
                "probabilities"
            ),
            scores.predict_class(raw_probabilities, CLASSES).alias("decided"),
            scores.is_confident(raw_probabilities, threshold).alias("snapped"),
        )
    )
    class_columns = [
        col("probabilities")[index].alias(name) for index, name in enumerate(CLASSES)
    ]
    return predictions.select("listing_id", *class_columns, "decided", "snapped")
