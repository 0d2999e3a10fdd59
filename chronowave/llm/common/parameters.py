"""Save and load a fitted classifier as a Parquet table of ``part``, ``key`` and ``value``.

A classifier has one weight per word or feature and is held in memory.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Parallel arrays of signed 64-bit keys and their numeric values.
ModelPart = tuple[np.ndarray, np.ndarray]


def scalars_to_part(*values: float) -> ModelPart:
    """Pack scalar values into a model part keyed by position."""
    return np.arange(len(values)), np.array(values)


def save_parts(spark: SparkSession, path: str, parts: Mapping[str, ModelPart]) -> None:
    """Write the model parts to a new directory on any file system that Spark supports."""
    tables = [
        pa.table(
            {
                "part": pa.repeat(name, len(keys)),
                "key": keys,
                "value": values.astype(float),
            }
        )
        for name, (keys, values) in parts.items()
    ]
    spark.createDataFrame(pa.concat_tables(tables).combine_chunks()).write.parquet(path)


def load_parts(spark: SparkSession, path: str, names: Sequence[str]) -> list[ModelPart]:
    """The named parts, each in order of its keys. Raises ``ValueError`` for another kind of model."""
    table = spark.read.parquet(path).toArrow().sort_by("key")
    if unexpected_parts := set(table["part"].unique().to_pylist()) - set(names):
        raise ValueError(
            f"{path} holds another kind of model, with {sorted(unexpected_parts)}"
        )
    parts = (table.filter(pc.field("part") == name) for name in names)
    return [(part["key"].to_numpy(), part["value"].to_numpy()) for part in parts]
