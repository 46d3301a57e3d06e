"""Batch inference on decoded images with a pretrained network."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

# This module runs in Python workers. Pickle it by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps RGB images in [0, 1] with shape (n, 3, height, width) to a feature vector and a probability per image.
InferenceFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class OnnxNetwork:
    """Loads a serialised ONNX model with one image input and the two named outputs."""

    model: bytes
    features_output: str = "features"
    probability_output: str = "probability"

    def __call__(self) -> InferenceFn:
        # Imported lazily because only the executors that score images need the runtime.
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )
        output_names = [self.features_output, self.probability_output]
        input_name = session.get_inputs()[0].name
        return lambda batch: tuple(session.run(output_names, {input_name: batch}))


def _image_to_tensor(image, height: int, width: int) -> np.ndarray:
    """Convert a decoded image to a channels-first RGB tensor in [0, 1], using nearest-neighbour resizing."""
    pixels = np.frombuffer(image.pixels, np.uint8).reshape(
        image.height, image.width, image.channels
    )
    row_indices = (2 * np.arange(height) + 1) * image.height // (2 * height)
    col_indices = (2 * np.arange(width) + 1) * image.width // (2 * width)
    channel_indices = [0, 0, 0] if image.channels == 1 else [2, 1, 0]
    return (
        pixels[np.ix_(row_indices, col_indices, channel_indices)]
        .transpose(2, 0, 1)
        .astype(np.float32)
        / 255
    )


def score_images(
    images_df: DataFrame,
    load_network: Callable[[], InferenceFn],
    height: int,
    width: int,
    batch_size: int = 32,
) -> DataFrame:
    """Replace the pixel data from ``scan_images`` with ``features`` and ``probability``, both null for unreadable files.

    The network is sent to each executor once and loaded once per task. Pixel data is never shuffled.
    """

    @pandas_udf("features array<float>, probability double")
    def run_inference(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = load_network()
        for pdf in pdfs:
            features = [None] * len(pdf)
            probabilities = [None] * len(pdf)
            readable_indices = np.flatnonzero(pdf["height"] > 0)
            for start in range(0, len(readable_indices), batch_size):
                batch_indices = readable_indices[start : start + batch_size]
                batch = np.stack(
                    [
                        _image_to_tensor(image, height, width)
                        for image in pdf.iloc[batch_indices].itertuples()
                    ]
                )
                for index, vector, probability in zip(
                    batch_indices, *network(batch), strict=True
                ):
                    features[index], probabilities[index] = (
                        np.ravel(vector),
                        probability.item(),
                    )
            yield pd.DataFrame({"features": features, "probability": probabilities})

    image_cols = ["height", "width", "channels", "pixels"]
    return (
        images_df.withColumn("__scored", run_inference(struct(*image_cols)))
        .select("*", "__scored.*")
        .drop("__scored", *image_cols)
    )
