"""Sparse feature bags built from several attribute types. Features are indexed first, so models shuffle only integers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substr

from foldwise.operators.joins import join_lookup, drop_null_rows
from foldwise.operators.ordering import with_row_number
from foldwise.operators.reshape import sorted_set, union_all
from foldwise.sources.tables import write_table


def _feature_name(kind: str) -> Column:
    return concat(lit(f"{kind}:"), col("value").cast("string")).alias("feature")


def to_feature_rows(
    attributes: Mapping[str, DataFrame], *keep_columns: str
) -> DataFrame:
    """Union the attribute tables, keyed by kind, mapping each non-null ``value`` to a ``feature`` named ``kind:value``."""
    return union_all(
        drop_null_rows(df, "value").select(*keep_columns, _feature_name(kind))
        for kind, df in attributes.items()
    )


@dataclass(frozen=True)
class FeatureBags:
    """``cells`` has a row per entity and ``feature``; ``numbering`` maps each of the ``width`` features to an ``index``.

    Both bag formats take a single aggregation over ``cells``, and only :meth:`with_names` shuffles feature names.
    """

    cells: DataFrame
    numbering: DataFrame
    width: int

    @property
    def rows(self) -> DataFrame:
        """One row per entity, with its feature ``indices`` in ascending order."""
        return self.with_names().drop("names")

    def with_names(self) -> DataFrame:
        """Return one row per entity, with its feature ``names`` and ``indices``."""
        by_entity = self.cells.groupBy(self.cells.columns[0])
        return by_entity.agg(
            sorted_set("feature").alias("names"), sorted_set("index").alias("indices")
        )


def build_feature_bags(
    entities: DataFrame, attributes: Mapping[str, DataFrame], keep_in: str | None = None
) -> FeatureBags:
    """Build one feature bag per entity from ``attributes``, which maps each kind to a table of entity and ``value``.

    Features are indexed from 0 in name order. If ``keep_in`` is set, the feature index is written to that location.
    """
    (entity_column,) = entities.columns
    feature_names = to_feature_rows(
        {kind: df.select("value").distinct() for kind, df in attributes.items()}
    )
    feature_index = with_row_number(feature_names, ["feature"], "index").withColumn(
        "index", col("index").cast("int")
    )
    if keep_in:
        feature_index = write_table(feature_index, keep_in, replace=True)

    def join_feature_index(kind: str, df: DataFrame) -> DataFrame:
        value = substr("feature", lit(len(kind) + 2)).try_cast(
            df.schema["value"].dataType
        )
        lookup = feature_index.filter(col("feature").startswith(f"{kind}:")).withColumn(
            "value", value
        )
        return join_lookup(df, lookup, "value", "inner").select(
            entity_column, "feature", "index"
        )

    entity_features = union_all(
        [entities, *[join_feature_index(kind, df) for kind, df in attributes.items()]]
    )
    return FeatureBags(entity_features, feature_index, feature_index.count())
