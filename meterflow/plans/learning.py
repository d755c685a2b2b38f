"""Queries that train models on historical readings or score streaming readings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import models
from meterflow.analytics.load_shapes import cluster_shapes, compute_load_shapes
from meterflow.schemas import ACTIVE_POWERS
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table, get_table_path
from meterflow.streaming.scoring import Model, StreamScorer


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transformers into four groups by daily load shape."""
    return cluster_shapes(
        compute_load_shapes(read_table(spark, data_dir, "serving_readings"))
    )


def load_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 9)
) -> DataFrame:
    """Train and save an hourly load model on readings before ``cutoff`` (local time), and forecast the later hours."""
    readings = read_table(spark, data_dir, "serving_readings")
    is_training = models.is_before(cutoff)
    model_path = new_workspace_path(spark, "load_forecast")
    models.save_model(models.train_forecast(readings.filter(is_training)), model_path)
    return models.forecast(
        models.aggregate_hourly_load(readings.filter(~is_training)),
        models.load_model(spark, model_path),
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a load baseline per gateway and hour of the day, then score the parsed stream for anomalies."""
    work_dir = new_workspace_path(spark, "stream_anomaly_scores")
    models.save_model(
        models.train_baselines(read_table(spark, data_dir, "serving_readings")),
        f"{work_dir}/baselines",
    )
    model = partial(
        models.score_anomalies,
        baselines=models.load_model(spark, f"{work_dir}/baselines"),
    )
    return _score_stream(
        StreamScorer(spark, model, f"{work_dir}/scores", ACTIVE_POWERS),
        data_dir,
        work_dir,
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, model: Model = models.score_power_balance
) -> DataFrame:
    """Score the parsed stream with the given model. The default model checks load against voltage and current."""
    work_dir = new_workspace_path(spark, "stream_model_scoring")
    return _score_stream(
        StreamScorer(spark, model, f"{work_dir}/scores"), data_dir, work_dir
    )


def _score_stream(scorer: StreamScorer, data_dir: str, work_dir: str) -> DataFrame:
    scorer.start(
        get_table_path(data_dir, "parsed_messages"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return scorer.scores.read()
