"""Jobs for the app store download model, trained on sample lines or raw page views."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from reelwise.functions.times import (
    DEFAULT_AS_OF,
    timestamp_literal,
    parse_time_or_epoch,
)
from reelwise.operators import app_features, evaluation, named_features
from reelwise.operators.feeds import parse_samples
from reelwise.operators.groups import ensure_parallelism
from reelwise.sources.scratch import materialize
from reelwise.sources.workspace import Workspace

__all__ = [
    "sparse_samples",
    "sparse_feature_index",
    "sparse_lr_weights",
    "sparse_lr_scores",
    "sparse_lr_auc",
    "app_cross_features",
    "app_sample_export",
    "app_download_model",
]

# Probabilities that are equal when rounded to this many decimal places count as ties for AUC.
AUC_DECIMALS = 9


def sparse_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each sparse training line into a label and a set of feature names."""
    return _ingest_samples(Workspace(spark, data_dir, out_dir))


def sparse_feature_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a dense index to each feature name in the training samples."""
    lines = Workspace(spark, data_dir, out_dir).feed("samples")
    return named_features.index_feature_names(parse_samples(lines).accepted)


def sparse_lr_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    iterations: int = named_features.ITERATIONS,
    step_size: float = named_features.STEP_SIZE,
) -> DataFrame:
    """Fit the download model on the training samples and export one weight per feature name."""
    ws = Workspace(spark, data_dir, out_dir)
    return _fit_on_lines(ws, materialize(_ingest_samples(ws)), iterations, step_size)


def sparse_lr_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the training samples with the exported weights, as a serving system would."""
    ws = Workspace(spark, data_dir, out_dir)
    samples = materialize(_ingest_samples(ws))
    export_paths = ws.output("sparse_lr_weights").paths()
    weights = (
        _import_weights(ws, export_paths[-1])
        if export_paths
        else _fit_on_lines(ws, samples)
    )
    return named_features.score_samples(samples, weights).select(
        "*", evaluation.predicted_label()
    )


def sparse_lr_auc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the download model's ROC AUC and log loss."""
    scores = materialize(sparse_lr_scores(spark, data_dir, out_dir))
    label_counts = evaluation.with_label_counts(scores)
    auc = evaluation.area_under_roc(label_counts, F.round("probability", AUC_DECIMALS))
    return auc.withColumn("log_loss", scores.agg(evaluation.mean_log_loss()).scalar())


def app_cross_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count views and downloads per feature cross with the device's apps, model and spending."""
    ws = Workspace(spark, data_dir, out_dir)
    views = app_features.validate_views(ws.read("app_views")).accepted
    return app_features.count_cross_features(views, ws.read("app_downloads"))


def app_sample_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export app views and download histories as training lines for the download model."""
    ws = Workspace(spark, data_dir, out_dir)
    sample_line = app_features.format_sample_line().alias("sample_line")
    views = app_features.with_feature_names(_ingest_views(ws), ws.read("app_downloads"))
    lines = materialize(views.select("device_id", "app_id", sample_line))
    ws.export_text("app_samples", lines.select("sample_line"))
    return lines


def app_download_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    holdout_days: int = 7,
    ridge: float = 50.0,
) -> DataFrame:
    """Fit the download model on older views, then score and evaluate a time-based holdout set."""
    ws = Workspace(spark, data_dir, out_dir)
    cutoff = timestamp_literal(as_of - timedelta(days=holdout_days))
    derived_columns = {
        "view_id": monotonically_increasing_id(),
        "label": (col("label") == app_features.DOWNLOADED).cast("int"),
        "held_out": parse_time_or_epoch(col("event_local_time")) >= cutoff,
    }
    views = materialize(
        ensure_parallelism(_ingest_views(ws)).withColumns(derived_columns)
    )
    features = materialize(
        app_features.explode_features(views, ws.read("app_downloads"), *derived_columns)
    )
    fitted_weights = named_features.fit_to_convergence(
        features.filter(~features.held_out), "view_id", ridge
    )
    weights = _export_weights(ws, "app_download_weights", fitted_weights)
    holdout = features.filter(features.held_out).select("view_id", "feature")
    view_details = views.select(
        "view_id", "device_id", "app_id", "event_local_time", "label"
    )
    scores = materialize(
        view_details.join(named_features.score_terms(holdout, weights), "view_id")
    )
    label_counts = evaluation.with_label_counts(scores)
    ws.report(
        "app_download_holdout",
        evaluation.area_under_roc(label_counts, col("probability")),
    )
    return scores.drop("view_id")


def _ingest_samples(ws: Workspace) -> DataFrame:
    samples, rejected = parse_samples(ws.lines_to_load("samples"))
    ws.quarantine("samples").insert_new(rejected, "line_no")
    return samples


def _ingest_views(ws: Workspace) -> DataFrame:
    views, rejected = app_features.validate_views(ws.read("app_views"))
    ws.quarantine("app_views").replace(rejected)
    return views


def _fit_on_lines(
    ws: Workspace,
    samples: DataFrame,
    iterations: int = named_features.ITERATIONS,
    step_size: float = named_features.STEP_SIZE,
) -> DataFrame:
    weights = named_features.fit_by_gradient_descent(
        samples, "line_no", iterations, step_size
    )
    return _export_weights(ws, "sparse_lr_weights", weights)


def _export_weights(ws: Workspace, name: str, weights: DataFrame) -> DataFrame:
    """Export the weights as text and return the values read back from the export."""
    return _import_weights(
        ws, ws.export_text(name, named_features.weights_as_lines(weights))
    )


def _import_weights(ws: Workspace, path: str) -> DataFrame:
    return named_features.weights_from_lines(ws.spark.read.text(path, lineSep="\n"))
