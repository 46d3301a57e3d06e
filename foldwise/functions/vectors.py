"""Build MLlib feature vectors from columns without using a Python worker."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, transform, unwrap_udt

from foldwise.functions.columns import quoted, sql_array

FEATURES_COL = "features"


def to_double_array(columns: Sequence[str], fill_value: float) -> Column:
    """Combine the named columns into an array of doubles, replacing nulls with ``fill_value``."""
    # The lambda keeps this out of whole-stage codegen, where hundreds of columns would generate a method too
    # large for the JVM to compile.
    array_sql = f"CAST({sql_array(map(quoted, columns))} AS ARRAY<DOUBLE>)"
    return expr(f"transform({array_sql}, cell -> coalesce(cell, {fill_value!r}D))")


def with_features(
    df: DataFrame,
    vector: Column,
    slots: Sequence[str] | int,
    cardinalities: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``vector`` as the features column, with ML attribute metadata from the slot names or slot count.

    ``cardinalities`` maps categorical slots to their number of categories. Trees split these on category subsets.
    """
    if isinstance(slots, int):
        ml_attr: dict[str, Any] = {"num_attrs": slots}
    else:
        attrs: dict[str, list] = {}
        for index, name in enumerate(slots):
            if cardinalities and name in cardinalities:
                attrs.setdefault("nominal", []).append(
                    {"idx": index, "name": name, "num_vals": cardinalities[name]}
                )
            else:
                attrs.setdefault("numeric", []).append({"idx": index, "name": name})
        ml_attr = {"num_attrs": len(slots), "attrs": attrs}
    return df.select("*", vector.alias(FEATURES_COL, metadata={"ml_attr": ml_attr}))


def _get_slot_metadata(df: DataFrame) -> list[dict]:
    attrs = df.schema[FEATURES_COL].metadata.get("ml_attr", {}).get("attrs", {})
    return sorted(
        (slot for slots in attrs.values() for slot in slots),
        key=lambda slot: slot["idx"],
    )


def feature_count(df: DataFrame) -> int:
    return df.schema[FEATURES_COL].metadata["ml_attr"]["num_attrs"]


def feature_names(df: DataFrame) -> list[str]:
    return [slot["name"] for slot in _get_slot_metadata(df)] or [
        f"feature_{index}" for index in range(feature_count(df))
    ]


def feature_levels(df: DataFrame) -> dict[str, int]:
    """Return the cardinality of each categorical feature."""
    return {
        slot["name"]: slot["num_vals"]
        for slot in _get_slot_metadata(df)
        if "num_vals" in slot
    }


def vector_indices_and_values(vector_col: str) -> tuple[Column, Column]:
    """Return the ascending indices and the stored values of a dense or sparse vector."""
    fields = unwrap_udt(vector_col)
    return (
        coalesce(
            fields["indices"], transform(fields["values"], lambda _, index: index)
        ),
        fields["values"],
    )


def category_metadata(n_categories: int) -> dict:
    """Return MLlib metadata that marks a column as categorical with ``n_categories`` values."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_categories}}


def append_categorical_feature(
    df: DataFrame, index_col: str, n_categories: int
) -> DataFrame:
    """Append the category index in ``index_col`` to the feature vector."""
    assembler = VectorAssembler(
        inputCols=["__shorter", index_col], outputCol=FEATURES_COL
    )
    input_df = df.withColumnRenamed(FEATURES_COL, "__shorter").withMetadata(
        index_col, category_metadata(n_categories)
    )
    return assembler.transform(input_df).drop("__shorter")


def select_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Slice the feature vector to keep only the named features."""
    slicer = VectorSlicer(inputCol="__all", outputCol=FEATURES_COL, names=list(names))
    return slicer.transform(df.withColumnRenamed(FEATURES_COL, "__all")).drop("__all")
