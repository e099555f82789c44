"""Save and load fitted classifiers on any file system Spark supports, so they can be reused without retraining."""

import io
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tiffinhouse.llm.quality_classifier import QualityModel
from tiffinhouse.llm.toxicity import ToxicityModel
from tiffinhouse.sources import files

Model = TypeVar("Model", QualityModel, ToxicityModel)


def save_model(
    spark: SparkSession, model: QualityModel | ToxicityModel, path: str
) -> None:
    """Write a new Parquet table with one row per model field, each serialized in NumPy's ``.npy`` format."""
    fields = pa.table(
        {"field": model._fields, "array": [_to_npy_bytes(value) for value in model]}
    )
    spark.createDataFrame(fields).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved model without using pickle. Raise ``ValueError`` if its fields do not match ``model_class``."""
    arrays = {
        field: np.load(io.BytesIO(npy_bytes))
        for field, npy_bytes in spark.read.parquet(files.escape_glob(path)).collect()
    }
    if set(arrays) != set(model_class._fields):
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return model_class(
        **{
            field: array if array.ndim else array.item()
            for field, array in arrays.items()
        }
    )


def _to_npy_bytes(value) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()
