"""Training data preparation and the two phases of a prediction job: holdout validation and the final fit."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from foldwise.concurrency import map_concurrently
from foldwise.functions.columns import ColumnLike, Names, as_column, as_names
from foldwise.functions.vectors import FEATURES_COL, feature_count
from foldwise.learning.matrices import LABEL_COL, WEIGHT_COL
from foldwise.learning.models import predict
from foldwise.operators.checks import DataCheckError
from foldwise.operators.reshape import union_all
from foldwise.storage import checkpoint

SPLIT_COL = "split"
FOLD_COL = "fold"

# The partition count is sqrt(cells / _TARGET_CELLS_PER_TASK), where a cell is one feature value. This balances
# per-task work against the cost of merging task results. _MAX_CELLS keeps partitions small enough to cache.
_TARGET_CELLS_PER_TASK = 250_000
_MAX_CELLS = 16_000_000


def prepare_training_data(
    df: DataFrame, id_cols: Names, cells_per_row: int | None = None
) -> DataFrame:
    """Return the labelled rows, deterministically partitioned and checkpointed for iterative estimators.

    Estimators sample by row position, so rows are partitioned and sorted by ``id_cols``, and the partition
    count depends only on the data. This makes a fit independent of the cluster, the input file layout and
    task retries. ``cells_per_row`` is the typical number of stored values per row for sparse features.
    """
    id_cols = as_names(id_cols)
    training_cols = {*id_cols, FEATURES_COL, LABEL_COL, WEIGHT_COL, SPLIT_COL, FOLD_COL}
    labelled_df = df.filter(isnotnull(LABEL_COL)).select(
        *[name for name in df.columns if name in training_cols]
    )
    num_cells = labelled_df.count() * (cells_per_row or feature_count(df))
    if not num_cells:
        raise DataCheckError("There are no labelled rows to learn from.")
    num_partitions = math.ceil(
        max(math.sqrt(num_cells / _TARGET_CELLS_PER_TASK), num_cells / _MAX_CELLS)
    )
    return checkpoint(
        labelled_df.repartition(num_partitions, *id_cols).sortWithinPartitions(*id_cols)
    )


def with_split(df: DataFrame, label: ColumnLike, is_holdout: Column) -> DataFrame:
    """Set ``split`` to ``test`` for unlabelled rows, and to ``holdout`` or ``train`` for labelled rows."""
    return df.withColumn(
        SPLIT_COL,
        when(isnull(label), "test").when(is_holdout, "holdout").otherwise("train"),
    )


@dataclass(frozen=True)
class Phase:
    """One of a job's two fits. It trains on the ``learns_from`` splits and predicts on the ``scores`` split."""

    scores: str
    learns_from: tuple[str, ...]

    def training(self, df: DataFrame) -> DataFrame:
        return df.filter(col(SPLIT_COL).isin(*self.learns_from))

    def scored(self, df: DataFrame) -> DataFrame:
        return df.filter(col(SPLIT_COL) == self.scores)

    def known(self, label: ColumnLike) -> Column:
        """Return the label for rows in this phase's training splits, and null for all other rows."""
        return when(col(SPLIT_COL).isin(*self.learns_from), as_column(label))


HOLDOUT = Phase("holdout", learns_from=("train",))
TEST = Phase("test", learns_from=("train", "holdout"))
PHASES = (HOLDOUT, TEST)


def training_data_by_phase(df: DataFrame) -> dict[Phase, DataFrame]:
    """Return the training subset of ``df`` for each phase."""
    return {phase: phase.training(df) for phase in PHASES}


def build_phase_tables(
    spark: SparkSession, build_table: Callable[[Phase], DataFrame]
) -> dict[Phase, DataFrame]:
    """Build one table per phase concurrently."""
    return dict(zip(PHASES, map_concurrently(spark, build_table, PHASES)))


def score_phases(
    models: Mapping[Phase, Model], tables: Mapping[Phase, DataFrame] | DataFrame
) -> DataFrame:
    """Return the holdout and test rows with a ``prediction`` from their phase's model. Phases may share a table."""
    tables = dict.fromkeys(models, tables) if isinstance(tables, DataFrame) else tables
    return union_all(
        predict(model, phase.scored(tables[phase])) for phase, model in models.items()
    )


def predict_all(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Add one prediction column per model, named after the model."""
    for name, model in models.items():
        df = predict(model, df, name)
    return df


@dataclass(frozen=True)
class PhaseModels:
    """Named models, each fitted once per phase."""

    models: Mapping[Phase, Mapping[str, Model]]

    @classmethod
    def fit(cls, estimators: Mapping[str, Estimator], df: DataFrame) -> "PhaseModels":
        keys = [(name, phase) for name in estimators for phase in PHASES]
        fitted = map_concurrently(
            df.sparkSession,
            lambda key: estimators[key[0]].fit(key[1].training(df)),
            keys,
        )
        models = dict(zip(keys, fitted))
        return cls(
            {
                phase: {name: models[name, phase] for name in estimators}
                for phase in PHASES
            }
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return out-of-sample predictions for the holdout and test rows."""
        return union_all(
            predict_all(models, phase.scored(df))
            for phase, models in self.models.items()
        )

    def score_training(self, df: DataFrame) -> DataFrame:
        """Return the final models' in-sample predictions for the labelled rows."""
        return predict_all(self.models[TEST], TEST.training(df))
