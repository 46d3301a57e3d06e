"""Encoders that assemble columns into the ``features`` vector required by each model family."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import (
    ColumnLike,
    as_column,
    index_to_level,
    level_to_index,
)
from foldwise.functions.vectors import (
    FEATURES_COL,
    category_metadata,
    feature_count,
    feature_levels,
    feature_names,
    to_double_array,
    vector_indices_and_values,
    with_features,
)
from foldwise.operators.encoders.base import Encoder
from foldwise.operators.encoders.categories import CountEncoder, LevelIndexer, OneHot
from foldwise.operators.encoders.numeric import Standardizer
from foldwise.operators.encoders.targets import MeanTargetEncoder, SmoothedTargetEncoder
from foldwise.operators.joins import join_lookup, drop_null_rows
from foldwise.operators.ordering import with_row_number
from foldwise.operators.reshape import to_long
from foldwise.sources.tables import create_small_table
from foldwise.storage import store

LABEL_COL = "label"
WEIGHT_COL = "weight"
SLOT_NAMES = "slot_names"
TERM_PREFIX = "term:"

# MLlib trees do not accept nulls. A sentinel below all real values lets a single split isolate missing values.
MISSING_SENTINEL = -1e30
# Columns with up to this many levels use a literal lookup, and larger ones a join. Both produce the same codes.
_MAX_LISTED_LEVELS = 1_000


def with_regression_label(df: DataFrame, value: ColumnLike) -> DataFrame:
    """Add a regression label column."""
    return df.withColumn(LABEL_COL, as_column(value).cast("double"))


def with_class_label(
    df: DataFrame, class_index: ColumnLike, n_classes: int
) -> DataFrame:
    """Add a classification label column. Its metadata declares every class, including any absent from a fold."""
    return df.withColumn(LABEL_COL, as_column(class_index).cast("double")).withMetadata(
        LABEL_COL, category_metadata(n_classes)
    )


def class_count(df: DataFrame) -> int | None:
    """Return the number of classes declared by :func:`with_class_label`, or ``None`` for regression."""
    return df.schema[LABEL_COL].metadata.get("ml_attr", {}).get("num_vals")


def with_array_features(df: DataFrame, values: ColumnLike, width: int) -> DataFrame:
    """Use a numeric array of length ``width``, such as pixels or an embedding, as the feature vector."""
    return with_features(
        df, array_to_vector(as_column(values).cast("array<double>")), width
    )


def store_with_sparse_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    slots: Sequence[str] | int,
    indices: ColumnLike,
    values: ColumnLike | None = None,
    levels: Mapping[str, int] | None = None,
) -> DataFrame:
    """Materialize ``keep_cols`` with a sparse feature vector of ``values`` (default 1.0) at ascending ``indices``.

    Spark cannot cast a struct to a vector, but both have the same Parquet layout. Writing the struct and
    reading it back as a vector avoids any per-row conversion. ``slots`` and ``levels`` define the feature
    metadata, as in ``with_features``.
    """
    indices = as_column(indices)
    n_features = slots if isinstance(slots, int) else len(slots)
    values = (
        array_repeat(lit(1.0), array_size(indices))
        if values is None
        else as_column(values)
    )
    vector_struct = struct(lit(0), lit(n_features), indices, values).cast(
        VectorUDT.sqlType().simpleString()
    )
    schema = StructType([df.schema[name] for name in keep_cols]).add(
        "__sparse", VectorUDT()
    )
    stored_df = store(df.select(*keep_cols, vector_struct.alias("__sparse")), schema)
    return with_features(stored_df, col("__sparse"), slots, levels).drop("__sparse")


def build_key_encoders(
    key: str, label: str, classes: Sequence[str | int] | None, fold: str
) -> tuple[list[Encoder], list[str]]:
    """Return tree-friendly encoders for a high-cardinality key, such as a shop ID, and their numeric output columns.

    The outputs are a unique code per level (-1 for null), the level's row count, and its out-of-fold rates for
    ``classes`` (or its out-of-fold mean label if ``classes`` is ``None``). All are named ``<key>__...`` and
    joined from lookup tables, so cardinality is unlimited.
    """
    indexer = LevelIndexer(key, f"{key}_")
    count_encoder = CountEncoder(key, f"{key}__count")
    if classes is None:
        target_encoder = MeanTargetEncoder(key, label, f"{key}__mean", fold=fold)
    else:
        target_encoder = SmoothedTargetEncoder(
            key,
            label,
            classes,
            f"{key}__rate",
            midpoint=20.0,
            steepness=10.0,
            fold=fold,
        )
    return [indexer, count_encoder, target_encoder], [
        *indexer.codes,
        count_encoder.output,
        *target_encoder.outputs,
    ]


def _index_levels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``key`` column's distinct non-null levels as strings, with a 0-based ``slot`` ordered by key and level."""
    long_df = to_long(
        df, [], {key: col(key).cast("string") for key in keys}, "key", "level"
    )
    return with_row_number(
        drop_null_rows(long_df, "level").distinct(), ["key", "level"], "slot"
    )


def _with_slot(df: DataFrame, levels_df: DataFrame, key: str) -> DataFrame:
    """Add ``__slot_<key>``, the row's slot from :func:`_index_levels`. It is null for null and unseen values."""
    lookup_df = (
        levels_df.filter(col("key") == key)
        .select("level", "slot")
        .toDF("__level", f"__slot_{key}")
    )
    return join_lookup(
        df.withColumn("__level", col(key).cast("string")), lookup_df, "__level"
    ).drop("__level")


@dataclass(eq=False)
class TreeFeatures(Encoder):
    """Assemble unscaled numeric columns and index-encoded categorical columns, which trees split as unordered sets.

    Every fitted level gets its own code regardless of cardinality; 0 is reserved for null and unseen values.
    Trees keep one histogram bin per level, so for keys whose cardinality grows with the table, use
    :func:`build_key_encoders` or :class:`SparseFeatures` instead.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    def learn(self, df: DataFrame) -> DataFrame | None:
        return _index_levels(df, self.categorical) if self.categorical else None

    def apply(self, df: DataFrame, state: DataFrame | None) -> DataFrame:
        codes = dict.fromkeys(self.categorical, lit(0))
        cardinalities = {}
        if self.categorical:
            slot_ranges = (
                state.groupBy("key").agg(F.min("slot"), F.count("*")).collect()
            )
            low_cardinality_keys = [
                key
                for key, _, n_levels in slot_ranges
                if n_levels <= _MAX_LISTED_LEVELS
            ]
            level_rows = sorted(
                state.filter(col("key").isin(low_cardinality_keys))
                .select("slot", "key", "level")
                .collect()
            )
            for key, first_slot, n_levels in slot_ranges:
                if key in low_cardinality_keys:
                    level_index = level_to_index(
                        col(key).cast("string"),
                        [row.level for row in level_rows if row.key == key],
                    )
                else:
                    df = _with_slot(df, state, key)
                    level_index = col(f"__slot_{key}") - first_slot
                codes[key], cardinalities[key] = (
                    zeroifnull(level_index + 1),
                    n_levels + 1,
                )
        values = concat(
            to_double_array(self.numeric, MISSING_SENTINEL),
            array(*codes.values()).cast("array<double>"),
        )
        encoded_df = with_features(
            df, array_to_vector(values), [*self.numeric, *codes], cardinalities
        )
        return encoded_df.drop(*[f"__slot_{key}" for key in codes])


@dataclass(eq=False)
class LinearFeatures(Encoder):
    """Assemble mean-imputed numeric columns and one-hot encoded categorical columns.

    With ``standardize``, every feature is scaled to zero mean and unit variance. Add high-cardinality
    columns afterwards with :class:`SparseIndicators`.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    standardize: bool = False

    def learn(self, df: DataFrame) -> dict:
        levels, moments = run_concurrently(
            df.sparkSession,
            lambda: OneHot(self.categorical).learn(df),
            lambda: Standardizer(self.numeric).learn(df),
        )
        if self.standardize and (indicators := OneHot.indicators(levels)):
            frequencies = df.agg(*map(avg, indicators.values())).first()
            moments |= {
                name: [freq, (freq * (1 - freq)) ** 0.5]
                for name, freq in zip(indicators, frequencies)
            }
        return {"levels": levels, "moments": moments}

    def apply(self, df: DataFrame, state: dict) -> DataFrame:
        feature_exprs = {
            **{name: col(name) for name in self.numeric},
            **OneHot.indicators(state["levels"]),
        }
        means, stddevs = (
            lit(list(stats))
            for stats in zip(
                *[state["moments"].get(name, (0.0, 1.0)) for name in feature_exprs]
            )
        )
        values = zip_with(
            array(*feature_exprs.values()).cast("array<double>"),
            means,
            lambda value, mean: coalesce(value, mean),
        )
        if self.standardize:
            values = zip_with(values, means, lambda value, mean: value - mean)
            values = zip_with(
                values,
                stddevs,
                lambda value, stddev: zeroifnull(try_divide(value, stddev)),
            )
        return with_features(df, array_to_vector(values), list(feature_exprs))


@dataclass(eq=False)
class SparseIndicators(Encoder):
    """Append a sparse one-hot encoding of each of the ``keys`` to the features, with no limit on cardinality.

    Null and unseen values are encoded as all zeros. The result is materialized.
    """

    keys: Sequence[str]

    def learn(self, df: DataFrame) -> DataFrame:
        return _index_levels(df, self.keys)

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        keep_cols = df.drop(FEATURES_COL).columns
        offset = feature_count(df)
        for key in self.keys:
            df = _with_slot(df, state, key)
        active_indices = array_compact(
            array(*[col(f"__slot_{key}") + offset for key in sorted(self.keys)])
        )
        indices, values = vector_indices_and_values(FEATURES_COL)
        values = concat(values, array_repeat(lit(1.0), array_size(active_indices)))
        return store_with_sparse_features(
            df,
            keep_cols,
            offset + state.count(),
            concat(indices, active_indices),
            values,
        )


@dataclass(eq=False)
class TermCounts(Encoder):
    """Append a sparse count feature ``term:<term>`` for each term in a small ``vocabulary`` to any existing features.

    ``terms`` and ``counts`` are parallel array columns holding each row's distinct terms and their counts.
    No shuffle is needed. The result is materialized without the columns in ``drop``.
    """

    terms: str
    counts: str
    vocabulary: Sequence[str]
    drop: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [TERM_PREFIX + term for term in self.vocabulary]

    def count_of(self, name: str) -> Column:
        """Return the value of the named term feature as a scalar column."""
        counts = map_from_arrays(self.terms, self.counts)
        return zeroifnull(try_element_at(counts, lit(name.removeprefix(TERM_PREFIX))))

    def learn(self, df: DataFrame) -> None:
        return None

    def apply(self, df: DataFrame, state: None) -> DataFrame:
        existing_names, levels = (
            (feature_names(df), feature_levels(df))
            if FEATURES_COL in df.columns
            else ([], {})
        )

        def build_entry(term: Column, count: Column) -> Column:
            slot = level_to_index(term, self.vocabulary) + len(existing_names)
            return when(
                slot.isNotNull(),
                struct(slot.alias("slot"), count.cast("double").alias("value")),
            )

        entries = coalesce(
            sort_array(array_compact(zip_with(self.terms, self.counts, build_entry))),
            array(),
        )
        indices_and_values = col("__cells.slot"), col("__cells.value")
        if existing_names:
            indices_and_values = map(
                concat, vector_indices_and_values(FEATURES_COL), indices_and_values
            )
        keep_cols = df.drop(FEATURES_COL, *self.drop).columns
        return store_with_sparse_features(
            df.withColumn("__cells", entries),
            keep_cols,
            existing_names + self.names,
            *indices_and_values,
            levels,
        )


@dataclass(eq=False)
class SparseFeatures(Encoder):
    """Assemble numeric, one-hot and term count features into a sparse vector of any size, for trees or linear models.

    The fitted state is a feature index table of ``slot`` (0-based), ``name`` and ``block``. The ``numeric``
    columns come first, with nulls replaced by ``missing``. Two blocks follow, each sorted by name: an indicator
    ``<column>=<value>`` per fitted value of the ``categorical`` columns, and a ``term:<term>`` feature per fitted
    key of the ``counts`` map. Null and unseen values are ignored. Slots are resolved with a join, so they are
    never inlined in a query plan or schema.

    ``row_id`` must be unique. The result is materialized without the feature input columns.
    If ``named`` is set, it also includes ``slot_names``, the feature names of each row's non-zero values.
    """

    row_id: str
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    counts: str | None = None
    missing: float = MISSING_SENTINEL
    named: bool = False

    def learn(self, df: DataFrame) -> DataFrame:
        numeric_slots = [
            (0, position, name) for position, name in enumerate(self.numeric)
        ]
        numeric_slots = create_small_table(
            df.sparkSession, numeric_slots, "block int, position int, name string"
        )
        slots_df = numeric_slots.unionByName(
            self._cells(df).select("block", "name").distinct(), allowMissingColumns=True
        )
        indexed_df = with_row_number(slots_df, ["block", "position", "name"], "slot")
        return indexed_df.select(col("slot").cast("int").alias("slot"), "name", "block")

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        def build_entry(slot: Column, value: Column, name: Column) -> Column:
            return struct(
                slot.alias("slot"),
                value.alias("value"),
                *([name.alias("name")] if self.named else []),
            )

        matched_df = join_lookup(self._cells(df), state, ["block", "name"], "inner")
        row_entries_df = matched_df.groupBy("row").agg(
            collect_list(build_entry(*map(col, ("slot", "value", "name"))))
        )
        numeric_entries = transform(
            to_double_array(self.numeric, float(self.missing)),
            lambda value, slot: build_entry(
                slot, value, index_to_level(slot, self.numeric).cast("string")
            ),
        )
        entries = concat(numeric_entries, coalesce(sort_array("__found"), array()))
        joined_df = df.join(
            row_entries_df.toDF(self.row_id, "__found"), self.row_id, "left"
        )
        joined_df = joined_df.withColumn(
            "__entries", F.filter(entries, lambda entry: entry["value"] != 0)
        )
        drop_cols = {
            *self.numeric,
            *self.categorical,
            self.counts,
            FEATURES_COL,
            SLOT_NAMES,
        } - {self.row_id}
        keep_cols = [name for name in df.columns if name not in drop_cols]
        if self.named:
            joined_df = joined_df.withColumn(SLOT_NAMES, col("__entries.name"))
            keep_cols = [*keep_cols, SLOT_NAMES]
        return store_with_sparse_features(
            joined_df, keep_cols, state.count(), "__entries.slot", "__entries.value"
        )

    def _cells(self, df: DataFrame) -> DataFrame:
        """Return the indicators and term counts of each ``row`` in long format."""
        indicators = [
            struct(lit(1), concat(lit(f"{name}="), col(name).cast("string")), lit(1.0))
            for name in self.categorical
        ]
        entries_type = "array<struct<block int, name string, value double>>"
        entries = array(*indicators).cast(entries_type)
        if self.counts:
            terms = transform(
                map_entries(self.counts),
                lambda term: struct(
                    lit(2), concat(lit(TERM_PREFIX), term["key"]), term["value"]
                ),
            )
            entries = concat(entries, coalesce(terms.cast(entries_type), array()))
        return drop_null_rows(
            df.select(col(self.row_id).alias("row"), inline(entries)), "name"
        )
