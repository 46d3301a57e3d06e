"""Features and models for duplicate question detection."""

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    col,
    concat,
    explode,
    try_divide,
)

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import recode
from foldwise.functions.numbers import is_divisible
from foldwise.functions.text import remove_stop_words
from foldwise.learning.learners import RandomForest
from foldwise.learning.matrices import WEIGHT_COL, TreeFeatures, with_class_label
from foldwise.learning.models import predict
from foldwise.learning.training import (
    HOLDOUT,
    SPLIT_COL,
    TEST,
    prepare_training_data,
    with_split,
)
from foldwise.operators.encoders.base import Encoder, fit_encoders
from foldwise.operators.encoders.numeric import Standardizer
from foldwise.operators.graph import mirror_pairs, count_neighbours
from foldwise.operators.joins import drop_null_rows
from foldwise.operators.metrics import log_loss
from foldwise.operators.ordering import top_k_levels
from foldwise.operators.sampling import class_weights, random_split
from foldwise.plans import job
from foldwise.plans.questions.texts import ID, read_pairs, tokenize
from foldwise.sources.outputs import OutputWriter
from foldwise.storage import store

IS_DUPLICATE = "is_duplicate"
GRAPH_FEATURE_COLUMNS = ("q1_freq", "q2_freq", "shared")

# Correct for class prior shift: duplicates are rarer in unseen pairs than in the labelled data.
CLASS_WEIGHTS = {0: 1.309028344, 1: 0.472001959}

DUPLICATE_MODEL = RandomForest(trees=30, depth=8, min_leaf=20)


@dataclass(eq=False)
class WordOverlap(Encoder):
    """Compute shared and exclusive word counts and the Jaccard similarity of ``tokens1`` and ``tokens2``.

    The features are computed once for all words and once excluding the ``n_common`` most frequent,
    which reflect a question's phrasing rather than its topic.
    """

    n_common: int = 50

    OUTPUTS = tuple(
        f"{prefix}_{metric}"
        for prefix in ("words", "topics")
        for metric in ("both", "only1", "only2", "jaccard")
    )

    def learn(self, df: DataFrame) -> list[str]:
        tokens = df.select(explode(concat("tokens1", "tokens2")).alias("token"))
        return sorted(
            row.token for row in top_k_levels(tokens, "token", self.n_common).collect()
        )

    def apply(self, df: DataFrame, state: list[str]) -> DataFrame:
        feature_exprs = []
        for stop_words in ([], state):
            left, right = (
                array_distinct(remove_stop_words(token_col, stop_words))
                for token_col in ("tokens1", "tokens2")
            )
            n_shared = array_size(array_intersect(left, right))
            n_exclusive = [array_size(tokens) - n_shared for tokens in (left, right)]
            feature_exprs += [
                n_shared,
                *n_exclusive,
                try_divide(n_shared, n_shared + n_exclusive[0] + n_exclusive[1]),
            ]
        return df.withColumns(dict(zip(self.OUTPUTS, feature_exprs, strict=True)))


def _compute_graph_features(pairs: DataFrame) -> DataFrame:
    return store(
        count_neighbours(pairs, ID, "question1", "question2").toDF(
            ID, *GRAPH_FEATURE_COLUMNS
        )
    )


@job
def question_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree and common-neighbour features, and their z-scores, from the graph of all question pairs."""
    graph_features = _compute_graph_features(read_pairs(spark, data_dir))
    return (
        Standardizer(GRAPH_FEATURE_COLUMNS)
        .fit(graph_features)
        .transform(graph_features)
    )


@job
def question_mirrored_split(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = 0.9,
    seed: int = 0,
    duplicate_share: float | None = None,
) -> DataFrame:
    """Randomly split the labelled pairs, augment them with swapped copies and add class weights.

    Splitting happens first, so a pair and its swapped copy are always in the same split. If ``duplicate_share``
    (the expected duplicate rate in unseen pairs) is set, the weights are derived from the data.
    """
    labelled = drop_null_rows(read_pairs(spark, data_dir), IS_DUPLICATE)
    weights = CLASS_WEIGHTS
    if duplicate_share is not None:
        weights = class_weights(
            labelled, IS_DUPLICATE, {0: 1 - duplicate_share, 1: duplicate_share}
        )
    return mirror_pairs(
        random_split(labelled, ID, train_fraction, seed), [("question1", "question2")]
    ).select(
        ID,
        "mirrored",
        SPLIT_COL,
        col("question1").alias("left_text"),
        col("question2").alias("right_text"),
        IS_DUPLICATE,
        recode(IS_DUPLICATE, weights).alias(WEIGHT_COL),
    )


@job
def duplicate_question_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Estimator = DUPLICATE_MODEL,
) -> DataFrame:
    """Train a classifier on raw question pairs and predict an order-invariant duplicate probability.

    Both orderings of each pair are used for training and scoring. The model is saved as a ``PipelineModel``
    and reloaded for scoring. Labelled pairs whose id is divisible by 10 form the holdout set.
    """
    writer = OutputWriter(spark, "duplicate_question_model", output_dir)
    pairs = read_pairs(spark, data_dir)
    tokens, graph_features = run_concurrently(
        spark,
        lambda: tokenize(pairs, IS_DUPLICATE),
        lambda: _compute_graph_features(pairs),
    )
    features_df = with_split(
        tokens.join(graph_features, ID), IS_DUPLICATE, is_divisible(ID, 10)
    )
    augmented = mirror_pairs(
        features_df, [("tokens1", "tokens2"), ("q1_freq", "q2_freq")]
    )

    encoders = fit_encoders(
        [WordOverlap(), TreeFeatures([*WordOverlap.OUTPUTS, *GRAPH_FEATURE_COLUMNS])],
        tokens,
    )
    train_df = with_class_label(
        encoders.transform(HOLDOUT.training(augmented)), IS_DUPLICATE, 2
    )
    model = learner.fit(
        prepare_training_data(
            train_df.withColumn(WEIGHT_COL, recode(IS_DUPLICATE, CLASS_WEIGHTS)),
            [ID, "mirrored"],
        )
    )
    saved_model = writer.model("model", PipelineModel([encoders, model]))

    predictions = predict(saved_model, augmented.filter(col(SPLIT_COL) != "train"))
    scored = predictions.groupBy(ID, SPLIT_COL, IS_DUPLICATE).agg(
        avg(col("prediction")[1]).alias("probability")
    )
    scored = writer.table("predictions", scored)
    loss = log_loss(
        IS_DUPLICATE,
        array(1 - col("probability"), "probability"),
        recode(IS_DUPLICATE, CLASS_WEIGHTS),
    )
    run_concurrently(
        spark,
        lambda: writer.report(
            "holdout", HOLDOUT.scored(scored).agg(loss.alias("weighted_log_loss"))
        ),
        lambda: writer.csv("submission", TEST.scored(scored).select(ID, "probability")),
    )
    return scored.drop(IS_DUPLICATE)
