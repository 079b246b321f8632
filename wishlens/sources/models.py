"""Model persistence. Each training run saves a new version, and readers load the latest complete one."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wishlens.scaling.folders import Folder


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a new model version under ``folder`` and mark it ready, making it the current version."""
    version = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
    model.save(f"{folder}/{version}")
    Folder(spark, folder).publish_text(f"{version}.ready", "")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest complete model version from ``folder``."""
    marker = Folder(spark, folder).last_name("*.ready")
    if marker is None:
        raise FileNotFoundError(f"No model has been saved to {folder}")
    return PipelineModel.load(f"{folder}/{marker.removesuffix('.ready')}")
