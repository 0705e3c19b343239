"""Document toxicity scoring with a string-kernel SVM that is robust to obfuscated spellings.

The SVM is trained on a bounded sample of labelled rows. The model is only a few hundred kilobytes,
so it is broadcast and documents are scored without a shuffle.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksieve.llm.batches import Batches, map_batches, map_texts, sanitize_text
from tracksieve.llm.toxicity_model import (
    ToxicityModel,
    calibrate,
    fit_and_score_holdout,
    deduplicated_indices,
)
from tracksieve.operators.groups import join_lookup

THRESHOLD = 0.3

_FOLDS = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """SVM hyperparameters (landmark count and error penalty) and training sample limits.

    Each class contributes at most ``sample_rows`` untruncated texts, up to ``sample_bytes`` total.
    """

    landmarks: int = 512
    cost: float = 10.0
    sample_rows: int = 2_000
    sample_bytes: int = 8 * 2**20


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for each labelled document. Conflicting labels resolve to 1."""
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = join_lookup(documents.select("doc_id", "text"), doc_labels, "doc_id")
    return labelled.filter("toxic IS NOT NULL").select("text", "toxic")


def _fit(
    spark: SparkSession,
    texts: pa.Array,
    labels: np.ndarray,
    toxic_share: float,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Fit the SVM on all rows in one task while other tasks cross-validate it for calibration."""
    sample_bc = spark.sparkContext.broadcast((texts, labels))
    folds = np.arange(len(labels)) % _FOLDS

    def fit_folds(batches: Batches) -> Batches:
        for fold in pa.Table.from_batches(batches)["id"].to_pylist():
            fitted = fit_and_score_holdout(
                *sample_bc.value, folds == fold, settings.landmarks, settings.cost
            )
            yield pa.record_batch({"fold": [fold], "fitted": [pickle.dumps(fitted)]})

    tasks = spark.range(_FOLDS + 1, numPartitions=_FOLDS + 1)
    fold_results = sorted(
        map_batches(tasks, fit_folds, "fold bigint, fitted binary").collect()
    )
    svms, holdout_features = zip(
        *(pickle.loads(row.fitted) for row in fold_results), strict=True
    )
    sample_bc.unpersist()
    labels_by_fold = labels[np.argsort(folds, kind="stable")]
    return ToxicityModel(
        svms[-1], calibrate(np.vstack(holdout_features), labels_by_fold, toxic_share)
    )


def train_toxicity(
    labelled: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on sentences or documents with ``text`` and ``toxic`` (0 or 1) columns.

    Unlabelled rows are dropped and the sample is deduplicated. If there are no toxic rows, the
    model assigns every text the same low score.
    """
    rows = labelled.filter("toxic IS NOT NULL").select(
        sanitize_text().alias("text"), F.col("toxic").cast("boolean")
    )
    class_counts = {True: 0, False: 0} | dict(rows.groupBy("toxic").count().collect())

    # Sample by text hash so the result does not depend on partitioning.
    class_size = F.when(F.col("toxic"), class_counts[True]).otherwise(
        class_counts[False]
    )
    sample_window = Window.partitionBy("toxic").orderBy("draw", "text")
    sample = (
        rows.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
        .filter(F.col("draw") * class_size <= settings.sample_rows)
        .filter(F.octet_length("text") <= settings.sample_bytes)
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(sample_window))
        .filter(f"place <= {settings.sample_rows} AND bytes <= {settings.sample_bytes}")
        .toArrow()
        .sort_by([("toxic", "ascending"), ("place", "ascending")])
    )
    toxic_share = (class_counts[True] + 0.1) / (
        class_counts[True] + class_counts[False] + 1
    )
    texts = sample["text"].combine_chunks()
    labels = sample["toxic"].to_numpy()
    unique_indices = deduplicated_indices(texts, labels)
    spark = labelled.sparkSession
    return _fit(
        spark, texts.take(unique_indices), labels[unique_indices], toxic_share, settings
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Null or empty text gets the minimum score."""
    model_bc = spark.sparkContext.broadcast(model)
    return map_texts(
        spark, lambda texts: pa.array(model_bc.value.score(texts)), "double"
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold) for each row."""
    score = toxicity_score(documents.sparkSession, model).alias("score")
    predicted = (F.col("score") >= threshold).cast("int")
    return documents.select("doc_id", score).withColumn("predicted", predicted)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(toxicity_score(documents.sparkSession, model) < threshold)
