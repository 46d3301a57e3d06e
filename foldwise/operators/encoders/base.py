"""Fitting, applying, saving and loading encoders."""

import dataclasses
import importlib
import json
from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from foldwise.concurrency import map_concurrently
from foldwise.functions.columns import Names, as_names
from foldwise.operators.joins import join_lookup
from foldwise.sources.filesystem import read_bytes, write_bytes
from foldwise.sources.tables import write_table
from foldwise.storage import store

_MANIFEST_FILE = "encoders.json"


@dataclasses.dataclass(eq=False)
class Encoder(Estimator):
    """An MLlib estimator configured through dataclass fields.

    The fitted state is a DataFrame if it grows with the data, and otherwise a small JSON-serializable value.
    DataFrame state stays in storage and is applied with a join, so there is no limit on cardinality.
    """

    def __post_init__(self) -> None:
        super().__init__()

    @abstractmethod
    def learn(self, df: DataFrame) -> Any:
        """Compute the fitted state that :meth:`apply` needs."""

    @abstractmethod
    def apply(self, df: DataFrame, state: Any) -> DataFrame:
        """Return ``df`` with the encoder's output columns."""

    def _fit(self, dataset: DataFrame) -> "FittedEncoders":
        return fit_encoders([self], dataset)


def fit_encoders(
    encoders: Sequence[Encoder], df: DataFrame, keep_in: str | None = None
) -> "FittedEncoders":
    """Fit independent encoders concurrently, saving them to the ``keep_in`` directory if it is given."""
    spark = df.sparkSession

    def fit(encoder: Encoder) -> Any:
        state = encoder.learn(df)
        return (
            store(state) if isinstance(state, DataFrame) and keep_in is None else state
        )

    fitted = FittedEncoders(encoders, map_concurrently(spark, fit, encoders))
    return fitted if keep_in is None else fitted.save_to(spark, keep_in)


def encode_per_key(
    encoders: Sequence[Encoder],
    df: DataFrame,
    fold: Names = (),
    keep_in: str | None = None,
) -> DataFrame:
    """Fit and apply encoders whose outputs depend only on their single ``key`` column and on ``fold``.

    Each key's encoders are applied to its distinct values, so ``df`` is joined once per key rather than
    once per encoder. If ``keep_in`` is given, they are saved to ``<keep_in>/<key>``.
    """

    def fit(key: str) -> FittedEncoders:
        return fit_encoders(
            [encoder for encoder in encoders if encoder.key == key],
            df,
            keep_in and f"{keep_in}/{key}",
        )

    return transform_per_key(
        df, list(dict.fromkeys(encoder.key for encoder in encoders)), fit, fold
    )


def transform_per_key(
    df: DataFrame,
    keys: Sequence[str],
    get_encoders: Callable[[str], Model],
    fold: Names = (),
) -> DataFrame:
    """Apply the fitted encoders that ``get_encoders`` returns for each key, as in :func:`encode_per_key`."""
    fold = as_names(fold)

    def build_lookup(key: str) -> DataFrame:
        encoded_df = get_encoders(key).transform(df.select(key, *fold).distinct())
        # Pack the outputs into a struct so that they pass through later joins as a single column.
        return store(
            encoded_df.select(
                key,
                *fold,
                struct(*encoded_df.drop(key, *fold).columns).alias(f"__{key}"),
            )
        )

    joined_df = df
    for key, lookup_df in zip(
        keys, map_concurrently(df.sparkSession, build_lookup, keys)
    ):
        joined_df = join_lookup(joined_df, lookup_df, [key, *fold], nulls_match=True)
    return joined_df.select(*df.columns, *[f"__{key}.*" for key in keys])


class FittedEncoders(Model, MLWritable, MLReadable):
    """Encoders with their fitted states. ``transform`` applies them in order."""

    def __init__(self, encoders: Sequence[Encoder], states: Sequence[Any]):
        super().__init__()
        self.encoders = list(encoders)
        self.states = list(states)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for encoder, state in zip(self.encoders, self.states, strict=True):
            dataset = encoder.apply(dataset, state)
        return dataset

    def save_to(self, spark: SparkSession, path: str) -> "FittedEncoders":
        """Save DataFrame states as Parquet and everything else as JSON, then return the reloaded encoders."""

        def save_encoder(index: int) -> dict:
            encoder = self.encoders[index]
            state = self.states[index]
            entry = {
                "module": type(encoder).__module__,
                "class": type(encoder).__name__,
            }
            entry["settings"] = dataclasses.asdict(encoder)
            if not isinstance(state, DataFrame):
                return {**entry, "state": state}
            write_table(state, f"{path}/table_{index}", replace=True)
            return {**entry, "schema": state.schema.jsonValue()}

        manifest = map_concurrently(spark, save_encoder, range(len(self.encoders)))
        write_bytes(
            spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2).encode()
        )
        return self.load_from(spark, path)

    @classmethod
    def load_from(cls, spark: SparkSession, path: str) -> "FittedEncoders":
        encoders, states = [], []
        for index, entry in enumerate(
            json.loads(read_bytes(spark, f"{path}/{_MANIFEST_FILE}"))
        ):
            encoder_cls = getattr(
                importlib.import_module(entry["module"]), entry["class"]
            )
            if not issubclass(encoder_cls, Encoder):
                raise TypeError(f"{entry['class']} is not an encoder.")
            encoders.append(encoder_cls(**entry["settings"]))
            if "schema" in entry:
                states.append(
                    spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
                        f"{path}/table_{index}"
                    )
                )
            else:
                states.append(entry["state"])
        return cls(encoders, states)

    def write(self) -> MLWriter:
        return _EncodersWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncodersReader()


class _EncodersWriter(MLWriter):
    """Save the encoders along with the metadata that ``PipelineModel`` needs to load them as a stage."""

    def __init__(self, fitted: FittedEncoders):
        super().__init__()
        self.fitted = fitted

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.fitted, path, self.sparkSession)
        self.fitted.save_to(self.sparkSession, path)


class _EncodersReader(MLReader):
    def load(self, path: str) -> FittedEncoders:
        return FittedEncoders.load_from(self.sparkSession, path)
