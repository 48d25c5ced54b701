"""Save and load fitted models as JSON so that later jobs can reuse them.

Files contain only numeric parameters, so loading one never executes code. They can be stored on
any filesystem that Spark can access.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from starhouse.llm.boosting import Forest
from starhouse.llm.skip_chain import SkipChain
from starhouse.sources import files

Model = Forest | SkipChain

_MODEL_CLASSES = {model_cls.__name__: model_cls for model_cls in (Forest, SkipChain)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a quality classifier or tagger, raising ``FileExistsError`` if ``path`` exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    fields = {name: np.asarray(value).tolist() for name, value in asdict(model).items()}
    files.write_text(
        spark, path, json.dumps({"kind": type(model).__name__, "fields": fields})
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``, restoring its parameters exactly."""
    payload = json.loads(files.read_text(spark, path))
    if not isinstance(payload, dict) or payload.get("kind") not in _MODEL_CLASSES:
        raise ValueError(f"{path} holds no model.")
    fields = {
        name: np.array(value) if isinstance(value, list) else value
        for name, value in payload["fields"].items()
    }
    return _MODEL_CLASSES[payload["kind"]](**fields)
