"""Read and write fitted models as JSON on any file system that Spark can access."""

import json
import posixpath
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from marketmesh.storage.folders import Folder


def write_model(
    spark: SparkSession, path: str, inputs: dict[str, Any], model: dict
) -> None:
    """Atomically write a new model file. ``inputs`` describes the features the model expects."""
    folder, name = _split_model_path(spark, path)
    content = json.dumps({"inputs": inputs, "model": model}, default=np.ndarray.tolist)
    folder.publish_text(name, content)


def read_model(spark: SparkSession, path: str, inputs: dict[str, Any]) -> dict:
    """Load a model, with arrays as lists. Raise ``ValueError`` if its ``inputs`` do not match."""
    folder, name = _split_model_path(spark, path)
    stored = json.loads(folder.read_text(name))
    if stored["inputs"] != inputs:
        raise ValueError(f"{path} was fitted on other features: {stored['inputs']}")
    return stored["model"]


def _split_model_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent, name = posixpath.split(str(path))
    return Folder(spark, parent or "."), name
