"""Batch inference with a classifier exported as an ONNX file."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, when

from puddlecast.ml.linear_model import LIVE_MODEL_NAME
from puddlecast.operators.features import FEATURES
from puddlecast.sources.folders import Folder

# The file is broadcast, and every Python worker holds a copy.
MAX_MODEL_BYTES = 256 * 2**20


def read_onnx_file(
    spark: SparkSession, path: str, name: str = LIVE_MODEL_NAME
) -> DataFrame:
    """Read an ``.onnx`` file into a single-row DataFrame of ``model_name`` and ``onnx_bytes``."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no model at {path}")
    file_df = spark.read.format("binaryFile").load(path)
    return file_df.select(
        lit(name).alias("model_name"), col("content").alias("onnx_bytes")
    )


def predict_with_onnx(
    model_files: DataFrame,
    name: str = LIVE_MODEL_NAME,
    features: Sequence[str] = FEATURES,
) -> Column:
    """Return the class predicted by the named model, or null if any feature is null.

    The model's first input receives ``features`` as a float32 matrix and its first output is used as the class code,
    regardless of their names. Each task loads the model once and scores whole Arrow batches.
    """
    bytes_within_limit = when(
        octet_length("onnx_bytes") <= MAX_MODEL_BYTES, col("onnx_bytes")
    )
    model_row = (
        model_files.filter(col("model_name") == name).select(bytes_within_limit).first()
    )
    if model_row is None:
        raise LookupError(f"There is no model file named {name!r}")
    if model_row[0] is None:
        raise ValueError(f"Model file {name!r} is larger than {MAX_MODEL_BYTES} bytes")
    broadcast_model = model_files.sparkSession.sparkContext.broadcast(
        bytes(model_row[0])
    )

    @arrow_udf("int")
    def classify(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers=["CPUExecutionProvider"]
        )
        input_name = session.get_inputs()[0].name
        output_name = session.get_outputs()[0].name
        for columns in batches:
            matrix = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            is_complete = ~np.isnan(matrix).any(axis=1)
            predictions = np.zeros(len(matrix), np.int32)
            if is_complete.any():
                predictions[is_complete] = np.ravel(
                    session.run([output_name], {input_name: matrix[is_complete]})[0]
                )
            yield pa.array(predictions, mask=~is_complete)

    return classify(*[col(feature).cast("float") for feature in features])
