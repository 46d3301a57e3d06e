"""A feed-forward classifier for wide sparse data, trained by iterative parameter mixing (McDonald et al., 2010).

MLlib's multilayer perceptron densifies every row, so its cost scales with rows times features. Here the cost
scales with the number of stored entries. Each epoch is one Spark job: every task trains a copy of the broadcast
weights on its partition and returns only the weights of the inputs it saw, which are then grouped by input and
averaged. Tasks are stateless between epochs, so the partitions of a lost executor are simply recomputed.

Each layer is a matrix with one row per input plus a final row of biases. The last column holds each row's
AdaGrad accumulator (the sum of squared gradients), which reduces the step size for frequent inputs.
"""

import io
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from foldwise.functions.vectors import (
    FEATURES_COL,
    feature_count,
    vector_indices_and_values,
)
from foldwise.learning.learners import Learner, fit_with_early_stopping
from foldwise.learning.matrices import LABEL_COL, class_count
from foldwise.operators.checks import DataCheckError
from foldwise.sources.filesystem import read_bytes, write_bytes

# This module runs in Python workers. Pickle it by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the model size, because the weights are broadcast and every task holds a copy.
MAX_WEIGHT_BYTES = 1 << 30
_MINIBATCH_SIZE = 32
# Initialize input weights near zero, so features unseen in training have almost no effect on predictions.
_INPUT_INIT_SCALE = 0.01
# One row of a layer and its training example count. Weights are binary so Spark moves them as a single value.
_LAYER_ROWS_SCHEMA = "layer long, input long, n_rows double, weights binary"

Layers = Sequence[np.ndarray]


@dataclass(eq=False)
class SparseNetwork(Learner):
    """A classifier with ReLU layers of the sizes in ``hidden``, regularized with a ``dropout`` rate.

    It works best on indicators and other features of roughly unit scale. ``fit_with_early_stopping`` chooses the
    number of epochs using ``patience``; ``passes`` is only a safety limit, and a fit that reaches it is reported.
    """

    hidden: Sequence[int]
    dropout: float = 0.3
    rate: float = 0.02
    passes: int = 250
    patience: int = 2
    seed: int = 0

    def train(self, rows: DataFrame) -> Model:
        if not 0 <= self.dropout < 1:
            raise ValueError(
                "The dropout is a share from 0 up to, but not including, 1."
            )
        return fit_with_early_stopping(
            self.uid, self._pass, rows, self.passes, self.patience, self.seed
        )

    def _first_layers(self, rows: DataFrame) -> Layers:
        layer_sizes = [feature_count(rows), *self.hidden, class_count(rows)]
        shapes = [
            (n_inputs + 1, n_units + 1)
            for n_inputs, n_units in zip(layer_sizes, layer_sizes[1:])
        ]
        if (
            n_bytes := 4 * sum(height * width for height, width in shapes)
        ) > MAX_WEIGHT_BYTES:
            raise DataCheckError(
                f"The weights would take {n_bytes} bytes. Select features, or narrow the first layer."
            )
        rng = np.random.default_rng(self.seed)
        init_scales = [_INPUT_INIT_SCALE, *[(2 / n) ** 0.5 for n in self.hidden]]
        layers = [
            scale * rng.standard_normal(shape, np.float32)
            for shape, scale in zip(shapes, init_scales)
        ]
        for layer in layers:
            layer[:, -1] = 1
        return layers

    def _pass(
        self, rows: DataFrame, start: "SparseNetworkModel | None"
    ) -> "SparseNetworkModel":
        start = start or SparseNetworkModel(self._first_layers(rows), 0)
        broadcast_layers = rows.sparkSession.sparkContext.broadcast(start.layers)
        train_fn = partial(
            _train_partition,
            dropout=self.dropout,
            rate=self.rate,
            seed=(self.seed, start.passes),
        )
        examples_df = rows.select(
            *vector_indices_and_values(FEATURES_COL), col(LABEL_COL).cast("int")
        ).toDF("indices", "values", "label")
        local_weights_df = examples_df.mapInArrow(
            lambda batches: train_fn(batches, broadcast_layers.value),
            _LAYER_ROWS_SCHEMA,
        )
        average_fn = partial(
            _average_weights, shapes=[layer.shape for layer in start.layers]
        )
        try:
            averaged_weights = (
                local_weights_df.repartition("layer", "input")
                .mapInArrow(average_fn, _LAYER_ROWS_SCHEMA)
                .toArrow()
            )
        finally:
            broadcast_layers.destroy()
        layers = [layer.copy() for layer in start.layers]
        for layer_index, input_indices, _, weights in _deserialize_weights(
            averaged_weights.to_batches()
        ):
            layers[layer_index][input_indices] = weights
        return SparseNetworkModel(layers, start.passes + 1)


class SparseNetworkModel(Model, MLWritable, MLReadable):
    """A network's ``layers`` after ``passes`` epochs. Adds a ``probability`` column without a shuffle."""

    def __init__(self, layers: Layers, passes: int):
        super().__init__()
        self.layers, self.passes = list(layers), passes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_layers = dataset.sparkSession.sparkContext.broadcast(self.layers)

        @arrow_udf("array<double>")
        def predict_proba(indices: pa.Array, values: pa.Array) -> pa.Array:
            first_layer, *other_layers = broadcast_layers.value
            minibatches = _iter_minibatches(indices, values, np.arange(len(indices)))
            probabilities = np.vstack(
                [
                    _forward(
                        [first_layer[active_inputs], *other_layers],
                        inputs,
                        [1] * len(other_layers),
                    )[1]
                    for _, active_inputs, inputs in minibatches
                ]
            )
            return _to_list_array(probabilities)

        return dataset.withColumn(
            "probability",
            array_to_vector(predict_proba(*vector_indices_and_values(FEATURES_COL))),
        )

    def write(self) -> MLWriter:
        return _SparseNetworkWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SparseNetworkReader()


class _SparseNetworkWriter(MLWriter):
    def __init__(self, model: SparseNetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        np.savez(buffer := io.BytesIO(), self.model.passes, *self.model.layers)
        write_bytes(self.sparkSession, f"{path}/layers.npz", buffer.getvalue())


class _SparseNetworkReader(MLReader):
    def load(self, path: str) -> SparseNetworkModel:
        content = read_bytes(
            self.sparkSession, f"{path}/layers.npz", MAX_WEIGHT_BYTES + (1 << 20)
        )
        passes, *layers = np.load(io.BytesIO(content)).values()
        return SparseNetworkModel(layers, int(passes))


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    start: Layers,
    dropout: float,
    rate: float,
    seed: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on a partition, and yield each layer's updated rows with the partition's example count."""
    layers = [layer.copy() for layer in start]
    rng = np.random.default_rng(seed)
    n_rows = 0.0
    updated_masks = [np.zeros(len(layer), bool) for layer in layers]
    for batch in batches:
        labels = batch["label"].to_numpy()
        n_rows = n_rows + len(batch)
        for row_indices, active_inputs, inputs in _iter_minibatches(
            batch["indices"], batch["values"], rng.permutation(len(batch))
        ):
            selectors = [active_inputs, *[slice(None)] * (len(layers) - 1)]
            draws = [
                rng.random((len(row_indices), len(layer) - 1)) for layer in layers[1:]
            ]
            dropout_masks = [
                (draw >= dropout) / np.float32(1 - dropout) for draw in draws
            ]
            active_weights = [
                layer[selector] for layer, selector in zip(layers, selectors)
            ]
            for weights, gradient in zip(
                active_weights,
                _gradients(active_weights, inputs, labels[row_indices], dropout_masks),
            ):
                weights[:, -1] += np.square(gradient).mean(axis=1)
                gradient *= rate / np.sqrt(weights[:, -1:])
                weights[:, :-1] -= gradient
            # Fancy indexing copied the first layer's rows, so write them back. The other layers are views.
            layers[0][active_inputs] = active_weights[0]
            for mask, selector in zip(updated_masks, selectors):
                mask[selector] = True
    for layer_index, (layer, input_indices) in enumerate(
        zip(layers, map(np.flatnonzero, updated_masks))
    ):
        yield _serialize_weights(
            layer_index,
            input_indices,
            np.full(len(input_indices), n_rows),
            layer[input_indices],
        )


def _average_weights(
    batches: Iterator[pa.RecordBatch], shapes: Sequence[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Average each layer row across tasks, weighted by the number of examples that each task trained on."""
    means = [np.zeros(shape) for shape in shapes]
    totals = [np.zeros(height) for height, _ in shapes]
    for layer_index, input_indices, counts, local_weights in _deserialize_weights(
        batches
    ):
        mean = means[layer_index]
        total = totals[layer_index]
        # A strictly increasing run has no duplicate indices, so its update of the running means can be vectorized.
        run_boundaries = np.flatnonzero(np.diff(input_indices) <= 0) + 1
        for indices, n_rows, weights in zip(
            *(
                np.split(array, run_boundaries)
                for array in (input_indices, counts, local_weights)
            )
        ):
            total[indices] += n_rows
            mean[indices] += (
                (weights - mean[indices]) * n_rows[:, None] / total[indices, None]
            )
    for layer_index, indices in enumerate(map(np.flatnonzero, totals)):
        yield _serialize_weights(
            layer_index,
            indices,
            totals[layer_index][indices],
            means[layer_index][indices],
        )


def _serialize_weights(
    layer_index: int, input_indices: np.ndarray, n_rows: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    buffers = [None, pa.py_buffer(weights.astype("<f4").tobytes())]
    binary_weights = pa.Array.from_buffers(
        pa.binary(4 * weights.shape[1]), len(input_indices), buffers
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "layer": np.full(len(input_indices), layer_index),
            "input": input_indices,
            "n_rows": n_rows,
            "weights": binary_weights,
        }
    )


def _deserialize_weights(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Invert :func:`_serialize_weights`, yielding ``(layer_index, input_indices, n_rows, weights)`` per batch and layer."""
    for batch in batches:
        layer_indices = batch["layer"].to_numpy()
        for layer_index in np.unique(layer_indices):
            layer_batch = batch.filter(pa.array(layer_indices == layer_index))
            weights = np.frombuffer(
                b"".join(layer_batch["weights"].to_numpy(zero_copy_only=False)), "<f4"
            )
            yield layer_index, layer_batch["input"].to_numpy(), layer_batch[
                "n_rows"
            ].to_numpy(), weights.reshape(len(layer_batch), -1)


def _iter_minibatches(
    indices: pa.Array, values: pa.Array, order: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each minibatch's row indices, active feature indices (plus the bias row) and dense values for those features."""
    for start in range(0, len(order), _MINIBATCH_SIZE):
        row_indices = order[start : start + _MINIBATCH_SIZE]
        feature_indices = indices.take(row_indices)
        active_inputs, column_indices = np.unique(
            feature_indices.flatten().to_numpy(), return_inverse=True
        )
        inputs = np.zeros((len(row_indices), len(active_inputs)), np.float32)
        inputs[feature_indices.value_parent_indices().to_numpy(), column_indices] = (
            values.take(row_indices).flatten().to_numpy()
        )
        yield row_indices, np.append(active_inputs, -1), inputs


def _forward(
    layers: Layers, inputs: np.ndarray, dropout_masks: Sequence
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each layer's input and the class probabilities. ``dropout_masks`` scales each hidden layer's units."""
    activations = [inputs]
    for layer, mask in zip(layers, dropout_masks):
        activations.append(
            np.maximum(activations[-1] @ layer[:-1, :-1] + layer[-1, :-1], 0) * mask
        )
    logits = (activations[-1] @ layers[-1][:-1, :-1] + layers[-1][-1, :-1]).astype(
        float
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _gradients(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray, dropout_masks: Sequence
) -> list[np.ndarray]:
    """Backpropagate the summed log loss and return its gradient with respect to each layer's weights and biases."""
    activations, delta = _forward(layers, inputs, dropout_masks)
    delta[np.arange(len(labels)), labels] -= 1
    delta, gradients = delta.astype(inputs.dtype), []
    for layer_index in reversed(range(len(layers))):
        gradients.append(
            gradient := np.empty(
                (len(layers[layer_index]), delta.shape[1]), delta.dtype
            )
        )
        np.matmul(activations[layer_index].T, delta, out=gradient[:-1])
        gradient[-1] = delta.sum(axis=0)
        if layer_index:
            delta = (
                (delta @ layers[layer_index][:-1, :-1].T)
                * (activations[layer_index] > 0)
                * dropout_masks[layer_index - 1]
            )
    return gradients[::-1]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
