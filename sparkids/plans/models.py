"""Saved model rounds: loading the newest complete round and storing rounds
as checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.operators.network import complete_rounds
from sparkids.session import workspace
from sparkids.sources.models import latest_complete, read_models, save_model
from sparkids.sources.tables import table


def load_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest round whose units and weight counts are complete;
    fails when no round is."""
    return latest_complete(table(spark, data_dir, "net_weights")).select(
        "round", "layer", "unit", "bias", "weights"
    )


def save_model_checkpoints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every complete round as its own partition and read the store
    back; incomplete rounds write nothing."""
    weights = table(spark, data_dir, "net_weights")
    complete = weights.join(F.broadcast(complete_rounds(weights)), "round", "left_semi")
    path = f"{out_dir or workspace(spark, 'save_model_checkpoints')}/models"
    save_model(complete, path)
    return read_models(spark, path).select("round", "layer", "unit", "bias", "weights")
