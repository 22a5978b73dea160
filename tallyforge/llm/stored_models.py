"""Model persistence, so a model can be fitted once and reused across data batches."""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import SparkSession


def _flatten_model(model, prefix: str = "") -> Iterator[tuple[str, np.ndarray]]:
    for name, value in vars(model).items():
        if is_dataclass(value):
            yield from _flatten_model(value, f"{prefix}{name}.")
        else:
            yield prefix + name, np.asarray(value)


def _restore_model[Model](
    model_cls: type[Model], arrays: Mapping, prefix: str = ""
) -> Model:
    if not is_dataclass(model_cls):
        return arrays[prefix.removesuffix(".")][()]
    return model_cls(
        *(
            _restore_model(field.type, arrays, f"{prefix}{field.name}.")
            for field in fields(model_cls)
        )
    )


def save_model(spark: SparkSession, model, path: str) -> None:
    """Write a ``Tagger``, ``ToxicityModel`` or ``ImportanceModel`` to a new Hadoop path."""
    np.savez(buffer := io.BytesIO(), **dict(_flatten_model(model)))
    row = (type(model).__name__, buffer.getvalue())
    spark.createDataFrame([row], "kind string, arrays binary").coalesce(
        1
    ).write.parquet(path)


def load_model[Model](spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a saved ``model_cls`` instance. Only numbers are deserialized, so no code is run."""
    row = spark.read.parquet(path).first()
    if row.kind != model_cls.__name__:
        raise ValueError(f"{path} holds a {row.kind}, not a {model_cls.__name__}")
    return _restore_model(model_cls, np.load(io.BytesIO(row.arrays)))
