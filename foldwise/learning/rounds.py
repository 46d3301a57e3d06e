"""Early stopping for gradient boosting: choose the number of rounds by validation error.

MLlib can validate during a fit, but it stops at the first round without improvement and cannot resume. That is
enough with several folds: each stops independently, no tree is trained twice, and the other folds compensate for
one that stops too early. A single validation set needs ``patience``. In that case the early-stopped fit only
estimates the length of a second fit, whose error is then evaluated per round. Both start with the same trees, so
the result equals a single fit that stops after ``patience`` rounds without improvement. The same approach can be
applied to the mean error across folds, when the last fraction of a percent is worth several times as many trees.

Large datasets benefit from many rounds. There, estimating and refitting would train more trees than a single fit
with the maximum number of rounds, so that single fit is used instead. Both strategies select the same rounds.
"""

import math
import statistics
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, exp, expr, get, posexplode

from foldwise.concurrency import map_concurrently, run_concurrently
from foldwise.functions.columns import Names, sql_array
from foldwise.functions.vectors import FEATURES_COL
from foldwise.learning.explaining import unwrap_model, feature_importance, tree_nodes
from foldwise.learning.learners import Boosting, Learner, can_validate
from foldwise.learning.models import MulticlassBoostingModel
from foldwise.learning.saving import SavedModels, description, rows_stamp, short_digest
from foldwise.learning.training import FOLD_COL, HOLDOUT, TEST, Phase
from foldwise.learning.validation import fold_sizes
from foldwise.operators.sampling import hashed_fold
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import create_small_table
from foldwise.storage import cached

EARLY_STOPPING_ROUNDS = 20
# One in this many training rows is held out to tune the number of rounds.
_VALIDATION_PARTS = 5
# With fewer training rows than this, the error is too noisy to assume that a long fit is needed.
_LARGE_DATASET_ROWS = 10_000


def truncate_ensemble(model: Model, rounds: int) -> Model:
    """Truncate a boosted model to its first ``rounds`` trees, which is equivalent to fitting that many rounds."""
    if isinstance(model, MulticlassBoostingModel):
        return MulticlassBoostingModel(
            [truncate_ensemble(unwrap_model(model), rounds)], model.setting
        )
    if rounds >= model.getNumTrees:
        return model
    # PySpark does not wrap the MLlib constructor that takes trees, tree weights and model dimensions.
    java_model = model._java_obj
    java_class = getattr(SparkSession.active()._jvm, java_model.getClass().getName())
    dimensions = (
        [model.numFeatures]
        if isinstance(model, GBTRegressionModel)
        else [model.numFeatures, model.numClasses]
    )
    return type(model)(
        java_class(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
            *dimensions,
        )
    )


def error_curve(model: Model, rows: DataFrame) -> list[float]:
    """Return a boosted model's error on ``rows`` after each round: RMSE for regression, otherwise its log loss."""
    if isinstance(model, GBTRegressionModel):
        return [math.sqrt(mse) for mse in model.evaluateEachIteration(rows, "squared")]
    if isinstance(model, MulticlassBoostingModel):
        model, rows = unwrap_model(model), model.class_tree.ask(rows)
    # MLlib reports the deviance, which is twice the log loss.
    return [deviance / 2 for deviance in model.evaluateEachIteration(rows)]


def find_best_round(
    curve: Sequence[float], patience: int = EARLY_STOPPING_ROUNDS
) -> int:
    """Return the 1-based round with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, error in enumerate(curve):
        if index - best_index > patience:
            break
        if error < curve[best_index]:
            best_index = index
    return best_index + 1


def count_improving_rounds(
    boosting: Boosting, train_df: DataFrame, val_df: DataFrame
) -> int:
    """Count the consecutive rounds that reduce the error on ``val_df``. This trains one extra tree."""
    return unwrap_model(boosting.fit_until_stalled(train_df, val_df)).getNumTrees


def _likely_needs_most_rounds(boosting: Boosting, n_training: int) -> bool:
    """Estimate whether most rounds will be needed. This heuristic affects only run time.

    The number of useful rounds grows with the square root of the row count and falls with the learning rate.
    """
    return (
        n_training >= _LARGE_DATASET_ROWS
        and math.sqrt(n_training) >= 10 * boosting.rate * boosting.rounds
    )


def _candidate_round_counts(
    max_rounds: int, patience: int, find_plateau_round: Callable[[], int]
) -> Iterator[int]:
    """Yield increasing round counts to fit and evaluate, ending with ``max_rounds``."""
    n_rounds = 2 * patience
    # When max_rounds is low, finding the plateau costs more rounds than it can save.
    if max_rounds > 5 * patience:
        plateau_round = find_plateau_round()
        # Improvements continue past the first plateau while noise masks the gains. An earlier plateau means more noise.
        n_rounds = plateau_round + min(2 * plateau_round, 3 * patience) + patience
    while n_rounds < max_rounds:
        yield n_rounds
        # Stopping just short of max_rounds is not worth the risk of another refit.
        n_rounds = 2 * n_rounds if 2 * n_rounds + patience < max_rounds else max_rounds
    yield max_rounds


def fit_with_validation_curve(
    boosting: Boosting,
    train_df: DataFrame,
    val_df: DataFrame,
    patience: int = EARLY_STOPPING_ROUNDS,
    curve_of: Callable[[Model, DataFrame], list[float]] = error_curve,
    n_training: int = 0,
) -> tuple[Model, list[float]]:
    """Fit a model and return it with its per-round error on ``val_df``.

    The curve ends ``patience`` rounds after the best round, or at ``boosting.rounds``; the model may have more trees.
    If the curve needs more rounds than estimated from the first plateau, the model is refitted with twice as many.
    If ``n_training``, the training row count, indicates a large dataset, it is fitted once with the maximum rounds.
    """
    models_by_rounds: dict[int, Model] = {}

    def find_plateau_round() -> int:
        stopped_model = boosting.fit_until_stalled(train_df, val_df)
        models_by_rounds[plateau_round := unwrap_model(stopped_model).getNumTrees] = (
            stopped_model
        )
        return plateau_round

    use_max_rounds = _likely_needs_most_rounds(boosting, n_training)
    for n_rounds in (
        [boosting.rounds]
        if use_max_rounds
        else _candidate_round_counts(boosting.rounds, patience, find_plateau_round)
    ):
        model = models_by_rounds.get(n_rounds) or replace(
            boosting, rounds=n_rounds
        ).fit(train_df)
        curve = curve_of(model, val_df)
        if (stop_round := find_best_round(curve, patience) + patience) <= n_rounds:
            break
    return model, curve[:stop_round]


@dataclass(frozen=True)
class FoldCurves:
    """The ``training`` and ``validation`` errors, indexed by round and then by fold, and the ``best`` round."""

    training: Sequence[Sequence[float]]
    validation: Sequence[Sequence[float]]
    best: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per round with the mean and population standard deviation of both errors across folds."""
        aggregations = (statistics.fmean, statistics.pstdev)
        rows = [
            (
                round_no,
                *[
                    aggregate(fold_errors)
                    for fold_errors in errors
                    for aggregate in aggregations
                ],
                round_no == self.best,
            )
            for round_no, errors in enumerate(zip(self.training, self.validation), 1)
        ]
        schema = "round_no int, train_mean double, train_std double, val_mean double, val_std double, is_best boolean"
        return create_small_table(spark, rows, schema)


def compute_fold_curves(
    boosting: Boosting,
    rows: DataFrame,
    patience: int = EARLY_STOPPING_ROUNDS,
    keep_in: str | None = None,
) -> FoldCurves:
    """Train all folds for the same number of rounds, with early stopping on their mean validation error.

    If ``keep_in`` is set, each completed fit is saved there, so an interrupted run repeats only the missing fits.
    """
    spark = rows.sparkSession
    model_store = SavedModels(rows.sparkSession, keep_in)

    def get_split(fold: int, is_validation: bool) -> DataFrame:
        return rows.filter((col(FOLD_COL) == fold) == is_validation)

    def fit_per_fold(step: object, fit: Callable[[int], Model]) -> list[Model]:
        def load_or_fit(fold: int) -> Model:
            return model_store.fitted(
                short_digest(fingerprint, description(boosting), step, fold),
                lambda: fit(fold),
            )

        return map_concurrently(spark, load_or_fit if keep_in else fit, folds)

    def find_max_plateau_round() -> int:
        stopped_models = fit_per_fold(
            "stall",
            lambda fold: boosting.fit_until_stalled(
                get_split(fold, False), get_split(fold, True)
            ),
        )
        return max(unwrap_model(model).getNumTrees for model in stopped_models)

    def fit_with_rounds(n_rounds: int) -> list[Model]:
        return fit_per_fold(
            n_rounds,
            lambda fold: replace(boosting, rounds=n_rounds).fit(get_split(fold, False)),
        )

    def compute_round_errors(
        models: list[Model], is_validation: bool
    ) -> list[tuple[float, ...]]:
        model_splits = zip(models, (get_split(fold, is_validation) for fold in folds))
        return list(
            zip(*map_concurrently(spark, lambda pair: error_curve(*pair), model_splits))
        )

    with cached(rows):
        folds = fold_sizes(rows)
        fingerprint = keep_in and rows_stamp(rows)
        for n_rounds in _candidate_round_counts(
            boosting.rounds, patience, find_max_plateau_round
        ):
            val_errors = compute_round_errors(models := fit_with_rounds(n_rounds), True)
            best_round = find_best_round([*map(statistics.fmean, val_errors)], patience)
            if best_round + patience <= n_rounds:
                break
        return FoldCurves(
            compute_round_errors(models, False)[: best_round + patience],
            val_errors[: best_round + patience],
            best_round,
        )


def tune_rounds_by_cv(boosting: Boosting, rows: DataFrame) -> Boosting:
    """Return ``boosting`` limited to the round by which every fold has stopped improving. Runs one fit per fold."""

    def find_plateau_round(fold: int) -> int:
        return count_improving_rounds(
            boosting,
            rows.filter(col(FOLD_COL) != fold),
            rows.filter(col(FOLD_COL) == fold),
        )

    with cached(rows):
        return replace(
            boosting,
            rounds=max(
                map_concurrently(
                    rows.sparkSession, find_plateau_round, fold_sizes(rows)
                )
            ),
        )


def tune_rounds_on_holdout(
    boosting: Boosting, train_df: DataFrame, val_df: DataFrame
) -> Boosting:
    """Return ``boosting`` with the number of rounds chosen by early stopping on ``val_df``."""
    if not can_validate(train_df, val_df, "boosting gets one round"):
        return replace(boosting, rounds=1)
    _, curve = fit_with_validation_curve(
        boosting, train_df, val_df, n_training=train_df.count()
    )
    return replace(boosting, rounds=find_best_round(curve))


def validation_split(rows: DataFrame, id_cols: Names) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into training and validation sets, holding out about 20% of IDs by hashing ``id_cols``."""
    is_validation = hashed_fold(id_cols, _VALIDATION_PARTS, "rounds") == 0
    return rows.filter(~is_validation), rows.filter(is_validation)


def tune_rounds_on_random_split(
    boosting: Boosting, rows: DataFrame, id_cols: Names
) -> Boosting:
    """Run :func:`tune_rounds_on_holdout` on a random 20% of IDs, at a fifth of the cost of cross-validation."""
    return tune_rounds_on_holdout(boosting, *validation_split(rows, id_cols))


def fit_best_rounds(
    boosting: Boosting,
    train_df: DataFrame,
    val_df: DataFrame,
    datasets: Sequence[DataFrame],
) -> list[Model]:
    """Fit one model per dataset, with the number of rounds that :func:`tune_rounds_on_holdout` selects.

    Tree levels are trained sequentially, so a single fit leaves a cluster mostly idle. When most rounds are
    likely to be needed, these fits run concurrently with the validation fit and are truncated afterwards.
    """
    spark = train_df.sparkSession
    n_training = train_df.count()
    if not _likely_needs_most_rounds(boosting, n_training) or val_df.isEmpty():
        return map_concurrently(
            spark, tune_rounds_on_holdout(boosting, train_df, val_df).fit, datasets
        )
    (validated_model, curve), *other_models = run_concurrently(
        spark,
        lambda: fit_with_validation_curve(
            boosting, train_df, val_df, n_training=n_training
        ),
        *[partial(boosting.fit, df) for df in datasets if df is not train_df],
    )
    return [
        truncate_ensemble(
            validated_model if df is train_df else other_models.pop(0),
            find_best_round(curve),
        )
        for df in datasets
    ]


@dataclass(eq=False)
class ValidatedBoosting(Learner):
    """A learner that fits on all rows, with the rounds that :func:`tune_rounds_on_random_split` selects."""

    boosting: Boosting
    ids: Names

    def train(self, rows: DataFrame) -> Model:
        return fit_best_rounds(
            self.boosting, *validation_split(rows, self.ids), [rows]
        )[0]


def report_phases(
    fitted_models: Sequence[Model],
    rows: Mapping[Phase, DataFrame],
    writer: OutputWriter,
    prefix: str = "",
) -> dict[Phase, Model]:
    """Return the models keyed by phase, and report the final model's ``<prefix>rounds`` and ``<prefix>importance``."""
    models = dict(zip(rows, fitted_models))
    writer.report_figures(
        f"{prefix}rounds", {"rounds": unwrap_model(models[TEST]).getNumTrees}
    )
    writer.report_figures(
        f"{prefix}importance", feature_importance(models[TEST], rows[TEST])
    )
    return models


def fit_phases(
    boosting: Boosting,
    rows: Mapping[Phase, DataFrame],
    writer: OutputWriter,
    prefix: str = "",
) -> dict[Phase, Model]:
    """Fit an already tuned learner on each phase's training ``rows``, then call :func:`report_phases`."""
    return report_phases(
        map_concurrently(writer.spark, boosting.fit, rows.values()),
        rows,
        writer,
        prefix,
    )


def tune_and_fit_phases(
    boosting: Boosting,
    rows: Mapping[Phase, DataFrame],
    id_cols: Names,
    writer: OutputWriter,
    prefix: str = "",
) -> dict[Phase, Model]:
    """Like :func:`fit_phases`, but also tune the number of rounds, without using any holdout labels."""
    fitted_models = fit_best_rounds(
        boosting, *validation_split(rows[HOLDOUT], id_cols), list(rows.values())
    )
    return report_phases(fitted_models, rows, writer, prefix)


def staged_predictions(
    model: MulticlassBoostingModel, rows: DataFrame, id_col: str
) -> DataFrame:
    """Return each row once per ``round``, without its features, with the model's ``prediction`` after that round."""
    ensemble = unwrap_model(model)
    binary_tasks = range(len(model.setting))
    leaves_df = (
        tree_nodes(rows.sparkSession, model)
        .filter("leftChild < 0")
        .select("treeID", "id", "prediction")
    )
    leaf_values = [[] for _ in range(ensemble.getNumTrees)]
    tree_weights = ensemble.treeWeights
    for tree_id, _, value in sorted(leaves_df.collect()):
        leaf_values[tree_id].append(f"{tree_weights[tree_id] * value!r}D")
    leaf_lookup = expr(sql_array(map(sql_array, leaf_values)))

    # Repartition before exploding by round, so the window needs no further shuffle.
    leaf_indices_df = (
        model.answers(rows, {ensemble.leafCol: "__answer"})
        .drop(FEATURES_COL)
        .repartition(id_col)
    )
    leaves_by_round = arrays_zip(
        *[col("answers")[task].alias(str(task)) for task in binary_tasks]
    )
    staged_df = leaf_indices_df.select(
        "*", posexplode(leaves_by_round).alias("tree", "leaf")
    )
    cumulative_window = (
        Window.partitionBy(id_col)
        .orderBy("tree")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    margins = [
        F.sum(get(get(leaf_lookup, "tree"), col("leaf")[str(task)].cast("int"))).over(
            cumulative_window
        )
        for task in binary_tasks
    ]
    prediction = model.class_tree.probabilities(
        [1 / (1 + exp(-2 * margin)) for margin in margins]
    ).alias("prediction")
    return staged_df.select(
        *rows.drop(FEATURES_COL).columns, (col("tree") + 1).alias("round"), prediction
    )
