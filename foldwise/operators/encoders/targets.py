"""Target encoders, which encode a key using the labels of its rows.

Given a ``fold`` column, each row is encoded out-of-fold to prevent target leakage. Rows with a null
fold, and DataFrames without the column, are treated as new data and encoded using all folds.
"""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    avg,
    coalesce,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    raise_error,
    try_divide,
    when,
    zeroifnull,
)

from foldwise.functions.columns import Names, as_names, level_to_index, sql_array
from foldwise.functions.randomness import uniform
from foldwise.functions.scores import weighted_sum
from foldwise.operators.encoders.base import Encoder
from foldwise.operators.joins import join_lookup, join_lookup_salted, drop_null_rows
from foldwise.operators.quantiles import exact_summary
from foldwise.operators.reshape import to_long

_NO_FOLD = -1


def _validated_fold(df: DataFrame, fold: str | None, n_folds: int) -> Column:
    """Return the row's fold, or ``_NO_FOLD``. An out-of-range fold would leak labels, so it fails the job."""
    if fold not in df.columns:
        return lit(_NO_FOLD)
    value = F.col(fold).cast("int")
    range_error = raise_error(f"{fold} must lie between 0 and {n_folds - 1}.")
    return (
        when(value.isNull(), _NO_FOLD)
        .when(value.between(0, n_folds - 1), value)
        .otherwise(range_error)
    )


@dataclass(eq=False)
class _ClassCounts(Encoder):
    """Count each key's rows by class and fold in one aggregation.

    The state holds ``__rows``, the key's total row count, and ``__counts``, a nested array with one entry per
    class and a final entry for all labelled rows. Each entry lists the total followed by the per-fold counts,
    so an out-of-fold count is the total minus the count in the row's own fold.
    """

    key: Names
    label: str
    classes: Sequence[str | int]
    prefix: str
    _: KW_ONLY
    fold: str | None = None
    n_folds: int = 5
    salt: str | None = None

    @property
    def outputs(self) -> list[str]:
        return [f"{self.prefix}_{name}" for name in self.classes]

    def _count_table(self, agg_sql: Callable[[int, int], str]) -> Column:
        """Build the nested ``__counts`` array from the SQL aggregates returned by ``agg_sql(entry, slot)``."""
        slots = range(1 + (self.n_folds if self.fold else 0))
        entries = [
            sql_array(agg_sql(entry, slot) for slot in slots)
            for entry in range(len(self.classes) + 1)
        ]
        return expr(sql_array(entries))

    def learn(self, df: DataFrame) -> DataFrame:
        keys = as_names(self.key)
        input_df = df.select(
            *keys,
            level_to_index(self.label, self.classes).alias("__class"),
            isnotnull(self.label).alias("__labelled"),
            _validated_fold(df, self.fold, self.n_folds).alias("__fold"),
        )

        def count_sql(entry: int, slot: int) -> str:
            condition = (
                f"__class = {entry}" if entry < len(self.classes) else "__labelled"
            )
            return (
                f"count_if({condition} AND __fold = {slot - 1})"
                if slot
                else f"count_if({condition})"
            )

        return input_df.groupBy(*keys).agg(
            F.count("*").alias("__rows"), self._count_table(count_sql).alias("__counts")
        )

    def _encode(
        self,
        df: DataFrame,
        state: DataFrame,
        encode_func: Callable[[int, Column, Column], Column],
        fallback: list | None = None,
        size_output: str | None = None,
    ) -> DataFrame:
        """Set each output to ``encode_func(class index, class count, labelled count)`` using out-of-fold counts.

        Keys missing from ``state`` use the ``fallback`` counts if given, and otherwise have null counts.
        """
        input_df = df.withColumn("__fold", _validated_fold(df, self.fold, self.n_folds))
        joined_df = join_lookup_salted(input_df, state, self.key, "__rows", self.salt)
        if fallback:
            joined_df = joined_df.withColumn(
                "__counts", coalesce("__counts", lit(fallback))
            )
        oof_counts = expr(
            "transform(__counts, entry -> entry[0] - IF(__fold >= 0, entry[__fold + 1], 0))"
        )
        *class_counts, n_labelled = (
            get("__evidence", entry) for entry in range(len(self.classes) + 1)
        )
        outputs = {
            name: encode_func(index, class_counts[index], n_labelled)
            for index, name in enumerate(self.outputs)
        }
        if size_output:
            outputs = {size_output: zeroifnull(n_labelled), **outputs}
        return (
            joined_df.withColumn("__evidence", oof_counts)
            .withColumns(outputs)
            .drop("__fold", "__rows", "__counts", "__evidence")
        )


@dataclass(eq=False)
class ClassRateEncoder(_ClassCounts):
    """Add each key's unsmoothed class rates as ``<prefix>_<class>``; null below ``min_count`` labelled rows."""

    min_count: int = 1

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        return self._encode(
            df,
            state,
            lambda _, count, n: when(n >= self.min_count, try_divide(count, n)),
        )


@dataclass(eq=False)
class SmoothedTargetEncoder(_ClassCounts):
    """Add each key's class rates, shrunk towards the global priors, as ``<prefix>_<class>``.

    With ``n`` labelled rows, the key's rate has weight ``1 / (damping + exp((midpoint - n) / steepness))``
    (Micci-Barreca, 2001). Keys with fewer than ``pool_below`` rows, labelled or not, are pooled, and
    unseen keys use the pooled counts too. For rows that have a fold, ``noise`` scales the value by a
    random factor between ``1 - noise`` and ``1 + noise``, derived from ``noise_id``.
    """

    midpoint: float = 5.0
    steepness: float = 1.0
    damping: float = 1.0
    pool_below: int = 1
    noise: float = 0.0
    noise_id: str | None = None

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        is_rare = f"__rows < {self.pool_below}"
        global_counts, pooled_counts = state.agg(
            self._count_table(lambda entry, slot: f"sum(__counts[{entry}][{slot}])"),
            self._count_table(
                lambda entry, slot: f"zeroifnull(sum(IF({is_rare}, __counts[{entry}][{slot}], 0)))"
            ),
        ).first()
        n_labelled = global_counts[-1][0]

        def smooth_rate(index: int, class_count: Column, n: Column) -> Column:
            prior = lit(
                global_counts[index][0] / n_labelled if n_labelled else None
            ).cast("double")
            weight = 1 / (self.damping + exp((self.midpoint - n) / self.steepness))
            rate = when(n > 0, prior + weight * (class_count / n - prior)).otherwise(
                prior
            )
            if not self.noise:
                return rate
            jitter = self.noise * (2 * uniform(self.noise_id, self.outputs[index]) - 1)
            return rate * when(F.col("__fold") != _NO_FOLD, 1 + jitter).otherwise(1)

        return self._encode(
            df, state.filter(f"NOT ({is_rare})"), smooth_rate, pooled_counts
        )


@dataclass(eq=False)
class SkillEncoder(_ClassCounts):
    """Add each key's class rates as ``<class>_frac`` and their sum weighted by ``points`` as ``<prefix>_skill``.

    ``<prefix>_labelled`` is the number of labelled rows used. Below ``min_count``, each rate falls back to its
    unweighted mean over the keys with at least ``min_count`` labelled rows.
    """

    points: Sequence[float]
    min_count: int = 20

    @property
    def outputs(self) -> list[str]:
        return [f"{name}_frac" for name in self.classes]

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        *class_totals, n_labelled = (
            F.col("__counts")[entry][0] for entry in range(len(self.classes) + 1)
        )
        eligible_df = drop_null_rows(state, self.key).filter(
            n_labelled >= self.min_count
        )
        mean_rates = eligible_df.agg(
            *[avg(try_divide(total, n_labelled)) for total in class_totals]
        ).first()

        def compute_rate(index: int, class_count: Column, n: Column) -> Column:
            return when(n >= self.min_count, try_divide(class_count, n)).otherwise(
                mean_rates[index]
            )

        encoded_df = self._encode(
            df, state, compute_rate, size_output=f"{self.prefix}_labelled"
        )
        return encoded_df.withColumn(
            f"{self.prefix}_skill", weighted_sum(self.outputs, self.points)
        )


@dataclass(eq=False)
class MeanTargetEncoder(Encoder):
    """Encode each key as its target mean, smoothed with ``prior_rows`` pseudo-observations at the global mean.

    Null and unseen keys get the global mean. Null targets are ignored.
    """

    key: Names
    target: str
    output: str
    prior_rows: float = 10.0
    fold: str | None = None
    n_folds: int = 5

    @property
    def outputs(self) -> list[str]:
        return [self.output]

    def learn(self, df: DataFrame) -> DataFrame:
        """Compute each key's overall target sum and count, followed by the out-of-fold values for each fold."""
        target = F.col(self.target).cast("double")
        fold = _validated_fold(df, self.fold, self.n_folds)
        targets = [
            target,
            *[
                when(fold != held_out, target)
                for held_out in range(self.n_folds if self.fold else 0)
            ],
        ]
        sums = array(*[zeroifnull(F.sum(col)) for col in targets])
        counts = array(*map(F.count, targets))
        return df.groupBy(*as_names(self.key)).agg(
            sums.alias("__sums"), counts.alias("__counts")
        )

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        global_mean = state.agg(
            try_divide(F.sum(F.col("__sums")[0]), F.sum(F.col("__counts")[0]))
        ).first()[0]
        prior = lit(global_mean).cast("double")
        slot = _validated_fold(df, self.fold, self.n_folds) - _NO_FOLD
        total = get("__sums", slot) + self.prior_rows * prior
        count = get("__counts", slot) + self.prior_rows
        mean = coalesce(try_divide(total, count), prior)
        return (
            join_lookup(df, state, self.key)
            .withColumn(self.output, mean)
            .drop("__sums", "__counts")
        )


@dataclass(eq=False)
class TargetStatsEncoder(Encoder):
    """Add ``<prefix>_count`` and the ``min, max, mean, p25, p75`` of a numeric target per key; all 0 without data.

    Quartiles are exact. A null key has count 0, but is treated as its own level for the other five statistics.
    Multiple ``key`` columns, each with its own ``prefix``, are encoded separately but fitted in one pass.
    """

    key: Names
    target: str
    prefix: Names
    fold: str | None = None
    n_folds: int = 5

    _STATISTICS = ("count", "min", "max", "mean", "p25", "p75")

    @property
    def outputs(self) -> list[str]:
        return [
            f"{prefix}_{statistic}"
            for prefix in as_names(self.prefix)
            for statistic in self._STATISTICS
        ]

    def learn(self, df: DataFrame) -> DataFrame:
        levels = {key: F.col(key).cast("string") for key in as_names(self.key)}
        fold = _validated_fold(df, self.fold, self.n_folds).alias("__fold")
        long_df = to_long(df, [self.target, fold], levels, "__key", "__level")
        weight = None
        if self.fold:
            # Out-of-fold quantiles cannot be derived by subtraction, so replicate each count to every other fold.
            other_folds = array_append(
                array_remove(lit(list(range(self.n_folds))), F.col("__fold")), _NO_FOLD
            )
            counts_df = long_df.groupBy(*long_df.columns).agg(
                F.count("*").alias("__rows")
            )
            long_df = counts_df.withColumn("__fold", explode(other_folds))
            weight = "__rows"
        stats = exact_summary(
            long_df,
            ["__key", "__level", "__fold"],
            self.target,
            {"p25": 0.25, "p75": 0.75},
            weight,
        )
        stats_with_count = stats.withColumn(
            "count", when(isnotnull("__level"), F.col("n"))
        )
        return stats_with_count.select("__key", "__level", "__fold", *self._STATISTICS)

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        result = df.withColumn("__fold", _validated_fold(df, self.fold, self.n_folds))
        on = ["__level", "__fold"]
        for key, prefix in zip(as_names(self.key), as_names(self.prefix), strict=True):
            stat_cols = [
                F.col(name).alias(f"{prefix}_{name}") for name in self._STATISTICS
            ]
            lookup = state.filter(F.col("__key") == key).select(*on, *stat_cols)
            result = join_lookup(
                result.withColumn("__level", F.col(key).cast("string")),
                lookup,
                on,
                nulls_match=True,
            )
        return result.drop(*on).fillna(0, self.outputs)
