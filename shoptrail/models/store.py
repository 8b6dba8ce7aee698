"""Save and load fitted models for reuse across Spark applications.

A model is a dataclass. Its DataFrames are stored as Parquet tables and its other fields as JSON.
"""

import json
from dataclasses import asdict, is_dataclass
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model to a new directory. The JSON is written last so a partial save cannot load."""
    fields = {}
    for name, value in vars(model).items():
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/tables/{name}")
        else:
            fields[name] = value
    payload = json.dumps(fields, default=asdict)
    spark.range(1, numPartitions=1).select(F.lit(payload)).write.text(f"{path}/values")


def load_model[Model](spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`."""
    fields = json.loads(spark.read.text(f"{path}/values").first().value)
    for name, field_type in get_type_hints(model_type).items():
        if field_type is DataFrame:
            fields[name] = spark.read.parquet(f"{path}/tables/{name}")
        elif is_dataclass(field_type):
            fields[name] = field_type(**fields[name])
    return model_type(**fields)
