"""Classify a connection's service from its size and timing, regardless of port.

The model is naive Bayes over binned features. It is trained on frequency counts, ignores missing
feature values, and does not use addresses or ports.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2

from wiretally.defaults import SCORE_FROM, TRAINING_DAYS
from wiretally.functions.times import MAX_EPOCH_SECONDS, TimeRange, as_micros, midnight
from wiretally.functions.values import as_count, null_if_missing, is_set
from wiretally.operators.groups import first_per_group
from wiretally.session import checkpoint, scratch_folder
from wiretally.sources.tables import Source, read_timestamped_log
from wiretally.storage import open_output
from wiretally.storage.folder import HadoopFolder

_CATEGORICAL_COLUMNS = ("proto", "conn_state", "history", "local_resp")
_COUNT_COLUMNS = ("orig_bytes", "resp_bytes")
FEATURES = (*_CATEGORICAL_COLUMNS, *_COUNT_COLUMNS, "duration")

_NUM_HASHED_FEATURES = 1 << 12
_SMOOTHING = 0.02

SCORED_TABLE = "scored_connections"
_VERSION = "versions/{:06d}"
_VERSION_FILE = "version.json"


def service_classifier(
    spark: SparkSession,
    source: Source,
    score_from: str = SCORE_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on connections before the `score_from` date and predict services from that date on.

    Returns one row per uid, with the `actual_service` detected by the sensor, if any. The model is
    saved as the next version in `model_dir`, for use by `label_connections`.
    """
    training_df = read_timestamped_log(
        spark, source, "conn_log", TimeRange.before(score_from)
    )
    model = train_service_model(training_df)
    save_version(spark, model, model_dir or scratch_folder(spark, "service-models"))
    scoring_df = read_timestamped_log(
        spark, source, "conn_log", TimeRange.since(score_from)
    )
    return predict_services(scoring_df, model)


def score_with_saved_models(
    spark: SparkSession,
    source: Source,
    training_days: Sequence[str] = TRAINING_DAYS,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain at the start of each day in `training_days` and score subsequent connections.

    Each model is trained on all data before its training day and saved as a new version. Each
    connection is scored with the latest version as of its timestamp, loaded from `model_dir`. The
    result is written to the `scored_connections` table.
    """
    if not training_days:
        raise ValueError("training_days must not be empty")
    model_dir = model_dir or scratch_folder(spark, "service-models")
    cutoffs = sorted(map(midnight, training_days))
    store = open_output(spark, output_dir, "scored-connections")
    store.forget(SCORED_TABLE)
    for start, end in zip(cutoffs, [*cutoffs[1:], MAX_EPOCH_SECONDS]):
        training_df = read_timestamped_log(
            spark, source, "conn_log", TimeRange(0, start)
        )
        version = save_version(spark, train_service_model(training_df), model_dir)
        scoring_df = read_timestamped_log(
            spark, source, "conn_log", TimeRange(start, end)
        )
        store.append(SCORED_TABLE, label_connections(scoring_df, model_dir, version))
    store.commit()
    return store.read(SCORED_TABLE)


def save_version(
    spark: SparkSession, model: PipelineModel | None, model_dir: str
) -> int:
    """Save a model as the next available version and return its number, keeping earlier versions.

    A version is published only after its model is fully written. A training run with no labelled
    data (`model` is None) still creates a version.
    """
    root = HadoopFolder(spark, model_dir)
    model_path = None
    if model:
        model_path = f"models/{uuid.uuid4().hex}"
        model.save(f"{root.location}/{model_path}")
    version = root.last_number(_VERSION) + 1
    while not root.claim(
        _VERSION.format(version), _VERSION_FILE, json.dumps({"files": model_path})
    ):
        version += 1
    return version


def load_version(
    spark: SparkSession, model_dir: str, version: int
) -> PipelineModel | None:
    root = HadoopFolder(spark, model_dir)
    if not root.exists(version_dir := _VERSION.format(version)):
        raise FileNotFoundError(f"no version {version} of a model in {model_dir}")
    model_path = json.loads(root.read(f"{version_dir}/{_VERSION_FILE}"))["files"]
    return PipelineModel.load(f"{root.location}/{model_path}") if model_path else None


def label_connections(
    connections: DataFrame, model_dir: str, version: int | None = None
) -> DataFrame:
    """Score each timestamped row that has a uid using a saved model version (default: latest)."""
    spark = connections.sparkSession
    version = version or HadoopFolder(spark, model_dir).last_number(_VERSION)
    model = load_version(spark, model_dir, version)
    features_df = connections.filter(is_set("uid")).select(
        "ts",
        "uid",
        lit(version).alias("model_version"),
        null_if_missing("service").alias("actual_service"),
        *_feature_columns(),
    )
    return _with_predictions(features_df, model).select(
        *features_df.columns[:4], "predicted_service"
    )


def train_service_model(connections: DataFrame) -> PipelineModel | None:
    """Train on connections with a sensor-detected service. Return None if there are none."""
    labelled = connections.filter(is_set("uid", "service")).select(
        "service", *_feature_columns()
    )
    examples = checkpoint(labelled.groupBy("service", *FEATURES).count())
    indexer = StringIndexer(inputCol="service", outputCol="label").fit(examples)
    if not indexer.labels:
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    encoded = hasher.transform(indexer.transform(examples))
    classifier = NaiveBayes(smoothing=_SMOOTHING, weightCol="count").fit(encoded)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_service", labels=indexer.labels
    )
    return PipelineModel([hasher, classifier, label_decoder])


def predict_services(connections: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return one prediction per uid, using the row with the fewest missing features."""
    null_count = sum(F.col(feature).isNull().cast("int") for feature in FEATURES)
    features_df = connections.filter(is_set("uid")).select(
        "uid", "service", *_feature_columns()
    )
    deduplicated = first_per_group(
        features_df.withColumn("missing", null_count),
        ["uid"],
        ["missing", *FEATURES],
        F.min(null_if_missing("service")).alias("actual_service"),
    )
    return _with_predictions(deduplicated, model).select(
        "uid", "actual_service", "predicted_service"
    )


def _with_predictions(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model:
        return model.transform(features_df)
    return features_df.withColumn("predicted_service", lit(None).cast("string"))


def _feature_columns() -> list[Column]:
    """Return all features as categorical columns, binning numeric values on a log2 scale."""
    numeric_cols = {name: as_count(name) for name in _COUNT_COLUMNS} | {
        "duration": as_micros("duration")
    }
    return [
        *(null_if_missing(name).alias(name) for name in _CATEGORICAL_COLUMNS),
        *(
            floor(log2(col + 1)).cast("string").alias(name)
            for name, col in numeric_cols.items()
        ),
    ]
