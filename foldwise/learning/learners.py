"""Wrappers that expose MLlib estimators through conventional data science hyperparameters.

Each learner is a standard ``Estimator``. It infers the task (regression or classification) from the
label metadata and converts regularization parameters that MLlib defines relative to data size or scale.
"""

import math
import warnings
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, sequence, stddev_pop

from foldwise.concurrency import map_concurrently, reserving_memory
from foldwise.functions.vectors import FEATURES_COL, feature_count, feature_levels
from foldwise.learning.class_trees import ClassTree
from foldwise.learning.matrices import (
    LABEL_COL,
    WEIGHT_COL,
    class_count,
    with_class_label,
    with_regression_label,
)
from foldwise.learning.models import (
    ConstantModel,
    MulticlassBoostingModel,
    MultiLabelModel,
    OneVsRestModel,
    predict,
)
from foldwise.learning.sparse_logistic import Problem, fit_sparse_logistic
from foldwise.operators.metrics import log_loss
from foldwise.operators.reshape import union_all
from foldwise.operators.sampling import hashed_fold
from foldwise.storage import cached

# Number of bins (candidate split thresholds) that trees use for a numeric feature.
NUMERIC_BINS = 32
# Solvers normally stop at their tolerance. This limit is only a safeguard, and reaching it emits a warning.
MAX_ITERATIONS = 5_000
# At this many sparse rows, a data pass costs more than its task startup, so a solver with fewer passes is faster.
_MANY_SPARSE_ROWS = 20_000
# Solver iterations per early stopping stage when training a neural network.
_ITERATIONS_PER_STAGE = 20
# Per-row object overhead, on top of the binned features, in the cache used for tree training.
_ROW_OVERHEAD_BYTES = 100
# Flags the rows used for built-in validation during boosting.
_IS_VALIDATION_COL = "__validates"


class ConvergenceWarning(UserWarning):
    """A solver hit its iteration limit before reaching its tolerance."""


class ValidationWarning(UserWarning):
    """There were too few rows for a validation split, so training fell back to its minimum length."""


def can_validate(
    train_df: DataFrame, validation_df: DataFrame, fallback_message: str
) -> bool:
    """Return whether both splits are non-empty, warning with ``fallback_message`` if not."""
    if train_df.isEmpty() or validation_df.isEmpty():
        warnings.warn(
            f"There are no rows to train or to validate on: {fallback_message}.",
            ValidationWarning,
            stacklevel=3,
        )
        return False
    return True


def _warn_not_converged(name: str, limit: int, unit: str = "iterations") -> None:
    warnings.warn(
        f"{name} did not converge in {limit} {unit}.", ConvergenceWarning, stacklevel=2
    )


def _check_convergence(model: Model) -> Model:
    # The summary is a property on some models and a method on others.
    summary = model.summary() if callable(model.summary) else model.summary
    if summary.totalIterations >= model.getMaxIter():
        _warn_not_converged(model.uid, model.getMaxIter())
    return model


def _weight_params(rows: DataFrame) -> dict[str, str]:
    return {"weightCol": WEIGHT_COL} if WEIGHT_COL in rows.columns else {}


def _num_features(rows: DataFrame) -> int:
    """Return the number of features, using the first row if the column has no ML attribute metadata."""
    return (
        feature_count(rows)
        if "ml_attr" in rows.schema[FEATURES_COL].metadata
        else len(rows.first()[FEATURES_COL])
    )


def _exclude_validation_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(~col(_IS_VALIDATION_COL))
        if _IS_VALIDATION_COL in rows.columns
        else rows
    )


@dataclass(eq=False)
class Learner(Estimator):
    def __post_init__(self) -> None:
        super().__init__()

    @abstractmethod
    def train(self, rows: DataFrame) -> Model:
        """Fit a model to the training rows."""

    def _fit(self, dataset: DataFrame) -> Model:
        return (
            ConstantModel([], [1.0])
            if class_count(dataset) == 1
            else self.train(dataset)
        )


@dataclass(eq=False)
class Baseline(Learner):
    """Baseline that predicts the mean label for regression or the class priors for classification."""

    def train(self, rows: DataFrame) -> Model:
        n_classes = class_count(rows)
        if n_classes is None:
            return ConstantModel([], rows.agg(avg(LABEL_COL)).first()[0])
        priors = [
            avg((col(LABEL_COL) == class_index).cast("double"))
            for class_index in range(n_classes)
        ]
        return ConstantModel([], list(rows.agg(*priors).first()))


@dataclass(eq=False)
class Ridge(Learner):
    """Ridge regression: least squares plus ``penalty`` times the squared weights of centred, unit-norm features.

    The default is effectively ordinary least squares; it only keeps collinear one-hot features solvable.
    """

    penalty: float = 1e-9

    def train(self, rows: DataFrame) -> Model:
        # MLlib divides its penalty by the label's standard deviation.
        label_stddev = rows.agg(stddev_pop(LABEL_COL)).first()[0]
        return LinearRegression(
            regParam=self.penalty * label_stddev, **_weight_params(rows)
        ).fit(rows)


def _to_reg_param(rows: DataFrame, c: float) -> float:
    """Convert ``c``, which scales the summed loss, to MLlib's ``regParam``, which is relative to the mean loss."""
    total_weight = (
        rows.agg(F.sum(WEIGHT_COL)).first()[0]
        if WEIGHT_COL in rows.columns
        else rows.count()
    )
    return 1 / (c * total_weight)


def _is_sparse_classification(rows: DataFrame) -> bool:
    first_row = rows.select(FEATURES_COL).first()
    return (
        (class_count(rows) or 0) > 1
        and first_row is not None
        and isinstance(first_row[0], SparseVector)
    )


def should_fit_jointly(rows: DataFrame, n_training: int) -> bool:
    """Return whether logistic models trained on ``n_training`` of the ``rows`` benefit from a joint fit."""
    return n_training >= _MANY_SPARSE_ROWS and _is_sparse_classification(rows)


@dataclass(eq=False)
class Logistic(Learner):
    """Logistic regression that minimises ``c`` times the summed log loss plus half the squared weights.

    With more than two classes, each has its own weights; ``multinomial`` enables this for two classes as well.
    Large sparse datasets use :func:`fit_sparse_logistic`, which reaches the same minimum in fewer passes.
    """

    c: float = 1.0
    iterations: int = MAX_ITERATIONS
    tolerance: float = 1e-6
    multinomial: bool = False

    def train(self, rows: DataFrame) -> Model:
        (model,) = self.fit_sparse(rows, [self.problem(rows)]) or [
            self._fit_scaled(rows)
        ]
        return model

    def problem(self, rows: DataFrame) -> Problem:
        return Problem(
            self.c, None if self.multinomial or class_count(rows) != 2 else 1
        )

    def fit_sparse(
        self, rows: DataFrame, problems: Sequence[Problem]
    ) -> list[Model] | None:
        """Fit one model per problem in shared data passes, or return ``None`` if MLlib's solver must be used."""
        if not _is_sparse_classification(rows):
            return None
        weight = col(WEIGHT_COL) if WEIGHT_COL in rows.columns else lit(1.0)
        class_stats = (
            rows.groupBy(LABEL_COL)
            .agg(count("*").alias("n"), F.sum(weight).alias("size"))
            .collect()
        )
        class_sizes = {row[LABEL_COL]: row.size for row in class_stats if row.size}
        # An empty class has no finite intercept, so there is no initial curvature estimate for it.
        if sum(row.n for row in class_stats) < _MANY_SPARSE_ROWS or set(
            class_sizes
        ) != set(range(class_count(rows))):
            return None
        class_sizes, n_features = np.array(
            [size for _, size in sorted(class_sizes.items())]
        ), len(rows.select(FEATURES_COL).first()[0])
        results = fit_sparse_logistic(
            rows,
            weight,
            n_features,
            class_sizes,
            problems,
            self.iterations,
            self.tolerance,
        )
        for model, converged in results:
            if not converged:
                _warn_not_converged(model.uid, self.iterations)
        return [model for model, _ in results]

    def _fit_scaled(self, rows: DataFrame) -> Model:
        estimator = LogisticRegression(
            family="multinomial" if self.multinomial else "auto",
            regParam=_to_reg_param(rows, self.c),
            standardization=False,
            maxIter=self.iterations,
            tol=self.tolerance,
            **_weight_params(rows),
        )
        return _check_convergence(estimator.fit(rows))


@dataclass(eq=False)
class LinearSvm(Learner):
    """Minimises ``c`` times the summed hinge loss plus half the squared weights. Predicts classes, not probabilities."""

    c: float = 1.0
    iterations: int = MAX_ITERATIONS
    # The hinge loss is non-smooth, so each extra digit of precision costs hundreds of data passes.
    tolerance: float = 1e-4

    def train(self, rows: DataFrame) -> Model:
        estimator = LinearSVC(
            regParam=_to_reg_param(rows, self.c),
            standardization=False,
            maxIter=self.iterations,
            tol=self.tolerance,
            **_weight_params(rows),
        )
        return _check_convergence(estimator.fit(rows))


def fit_with_early_stopping(
    name: str,
    fit_stage: Callable[[DataFrame, Model | None], Model],
    rows: DataFrame,
    max_stages: int,
    patience: int,
    seed: int,
) -> Model:
    """Fit a classifier with early stopping. ``fit_stage`` warm-starts from a model, or starts fresh given ``None``.

    To limit overfitting, training stops once the log loss on a 20% holdout has not improved for ``patience``
    consecutive stages. The best stage is then refitted on all rows.
    """
    is_validation = hashed_fold(FEATURES_COL, 5, seed) == 0
    train_df = rows.filter(~is_validation)
    validation_df = rows.filter(is_validation)
    if not can_validate(train_df, validation_df, "the network gets one stage"):
        return fit_stage(rows, None)
    best_warm_start = None
    model = None
    best_loss = math.inf
    stages_since_best = 0
    for _ in range(max_stages):
        warm_start = model
        model = fit_stage(train_df, model)
        stages_since_best = stages_since_best + 1
        loss = (
            predict(model, validation_df)
            .agg(log_loss(LABEL_COL, "prediction"))
            .first()[0]
        )
        if loss < best_loss:
            best_warm_start = warm_start
            best_loss = loss
            stages_since_best = 0
        if stages_since_best >= patience:
            break
    else:
        _warn_not_converged(name, max_stages, "stages")
    return fit_stage(rows, best_warm_start)


@dataclass(eq=False)
class MultilayerPerceptron(Learner):
    """Feed-forward classifier for dense features, with the given ``hidden`` layer sizes.

    Features are standardised first because small inputs barely affect MLlib's sigmoid units. The network is
    unregularized, so it is trained by :func:`fit_with_early_stopping` with the given ``patience``. For
    high-dimensional sparse features, use ``SparseNetwork``.
    """

    hidden: Sequence[int]
    iterations: int = MAX_ITERATIONS
    standardize: bool = True
    seed: int = 0
    patience: int = 2

    def train(self, rows: DataFrame) -> Model:
        max_stages = math.ceil(self.iterations / _ITERATIONS_PER_STAGE)
        return fit_with_early_stopping(
            self.uid, self._stage, rows, max_stages, self.patience, self.seed
        )

    def _stage(self, rows: DataFrame, start: Model | None) -> Model:
        scaler_stages = (
            [StandardScaler(inputCol=FEATURES_COL, outputCol="__scaled", withMean=True)]
            if self.standardize
            else []
        )
        network = MultilayerPerceptronClassifier(
            featuresCol="__scaled" if scaler_stages else FEATURES_COL,
            layers=[feature_count(rows), *self.hidden, class_count(rows)],
            maxIter=_ITERATIONS_PER_STAGE,
            seed=self.seed,
        )
        if start:
            network.setInitialWeights(start.stages[-1].weights)
        return Pipeline(stages=[*scaler_stages, network]).fit(rows)


@dataclass(eq=False, kw_only=True)
class DecisionTree(Learner):
    """A single decision tree with at least ``min_leaf`` rows per leaf."""

    depth: int
    min_leaf: int = 1
    seed: int = 0

    def _cached_bytes(self, n_features: int) -> int:
        """Estimate the bytes MLlib caches per training row. Every feature is binned, even in sparse rows."""
        return _ROW_OVERHEAD_BYTES + 4 * n_features

    def _grow(self, kind: type[Estimator], rows: DataFrame, **params) -> Model:
        max_cardinality = max(feature_levels(rows).values(), default=0)
        n_copies = 1
        if max_cardinality:
            # MLlib rejects a categorical feature with more levels than there are rows. Replicating every row and
            # scaling the minimum leaf size by the same factor avoids this without changing any split's gain.
            n_copies = math.ceil(
                max_cardinality
                / max(_exclude_validation_rows(rows).limit(max_cardinality).count(), 1)
            )
        if n_copies > 1:
            rows = rows.withColumn("__copy", explode(sequence(lit(1), lit(n_copies))))
        estimator = kind(
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf * n_copies,
            maxBins=max(NUMERIC_BINS, max_cardinality),
            seed=self.seed,
            **_weight_params(rows),
            **params,
        )
        with reserving_memory(
            rows.sparkSession, rows.count() * self._cached_bytes(_num_features(rows))
        ):
            return estimator.fit(rows)

    def train(self, rows: DataFrame) -> Model:
        return self._grow(
            DecisionTreeClassifier if class_count(rows) else DecisionTreeRegressor, rows
        )


@dataclass(eq=False, kw_only=True)
class RandomForest(DecisionTree):
    """A random forest. ``column_share`` is the fraction of features considered at each split."""

    trees: int
    column_share: float = 0.5

    def _cached_bytes(self, n_features: int) -> int:
        # Each row also stores its bootstrap sample count for every tree.
        return super()._cached_bytes(n_features) + 4 * self.trees

    def train(self, rows: DataFrame) -> Model:
        estimator_cls = (
            RandomForestClassifier if class_count(rows) else RandomForestRegressor
        )
        return self._grow(
            estimator_cls,
            rows,
            numTrees=self.trees,
            featureSubsetStrategy=str(float(self.column_share)),
        )


@dataclass(eq=False, kw_only=True)
class Boosting(DecisionTree):
    """Gradient-boosted trees for regression and for binary or multiclass classification.

    MLlib gives the first tree full weight and applies the learning ``rate`` only to later trees, so it needs
    far fewer ``rounds`` than implementations that start from a constant. Each round costs ``depth``
    data passes. Jobs treat ``rounds`` as an upper bound and select the actual number by validation.
    ``column_share`` also accepts ``"sqrt"``, meaning the square root of the number of features.
    """

    rate: float
    rounds: int
    min_leaf: int = 20
    row_share: float = 0.7
    column_share: float | str = 0.7

    def _cached_bytes(self, n_features: int) -> int:
        # Each round caches a second copy of the rows with their residuals.
        return 2 * super()._cached_bytes(n_features)

    def train(self, rows: DataFrame) -> Model:
        n_classes = class_count(rows)
        if n_classes is None:
            return self._boost(GBTRegressor, rows)
        if n_classes == 2:
            return self._boost(GBTClassifier, rows)
        class_tree = ClassTree.fit(_exclude_validation_rows(rows))
        return MulticlassBoostingModel(
            [self._boost(GBTClassifier, class_tree.ask(rows))], class_tree.questions
        )

    def fit_until_stalled(self, train_df: DataFrame, validation_df: DataFrame) -> Model:
        """Fit once with early stopping, ending at the first tree that increases the loss on ``validation_df``.

        The model keeps the preceding trees, which match the first trees of a regular fit on ``train_df``.
        """
        flagged_dfs = (
            df.withColumn(_IS_VALIDATION_COL, lit(flag))
            for df, flag in [(train_df, False), (validation_df, True)]
        )
        return self.train(union_all(flagged_dfs))

    def _boost(self, kind: type[Estimator], rows: DataFrame) -> Model:
        validation_params = (
            {"validationIndicatorCol": _IS_VALIDATION_COL, "validationTol": 0.0}
            if _IS_VALIDATION_COL in rows.columns
            else {}
        )
        feature_subset = self.column_share
        return self._grow(
            kind,
            rows,
            stepSize=self.rate,
            maxIter=self.rounds,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                feature_subset
                if isinstance(feature_subset, str)
                else str(float(feature_subset))
            ),
            **validation_params,
        )


@dataclass(eq=False)
class MultiLabel(Learner):
    """Fits an independent regression ``learner`` for each element of a multi-hot ``label`` array."""

    learner: Estimator
    n_labels: int

    def train(self, rows: DataFrame) -> Model:
        def fit_label(label_index: int) -> Model:
            return self.learner.fit(
                with_regression_label(rows, col(LABEL_COL)[label_index])
            )

        with cached(rows):
            return MultiLabelModel(
                map_concurrently(rows.sparkSession, fit_label, range(self.n_labels))
            )


@dataclass(eq=False)
class OneVsRest(Learner):
    """Fits a probabilistic binary ``learner`` for each class against all other classes.

    On large sparse datasets, logistic models are fitted jointly to share data passes.
    """

    learner: Estimator

    def train(self, rows: DataFrame) -> Model:
        if isinstance(self.learner, Logistic) and not self.learner.multinomial:
            problems = [
                Problem(self.learner.c, class_index)
                for class_index in range(class_count(rows))
            ]
            if models := self.learner.fit_sparse(rows, problems):
                return OneVsRestModel(models)

        def fit_class(class_index: int) -> Model:
            return self.learner.fit(
                with_class_label(rows, col(LABEL_COL) == class_index, 2)
            )

        with cached(rows):
            return OneVsRestModel(
                map_concurrently(rows.sparkSession, fit_class, range(class_count(rows)))
            )
