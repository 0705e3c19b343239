"""First-stage model that predicts the probability of a track being liked."""

import math
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import double
from tracksieve.models.boosted import BatchScorer
from tracksieve.models.learners import (
    CLASSIFIER_TYPES,
    Classifier,
    ClassWeights,
    Learner,
    min_training_partitions,
)
from tracksieve.operators.components import Components
from tracksieve.operators.evaluation import PREDICTED_LIKED_SQL
from tracksieve.operators.scaling import Scaling
from tracksieve.operators.splitting import ClassCounts
from tracksieve.session import JobPool, materialize
from tracksieve.sources.files import read_json_document, write_json_document

# Spark adds the partition index to the seed, so sub-forest seeds are spaced apart to avoid overlap.
_SEED_STEP = 1_000_003


def class_weight_column(weights: ClassWeights) -> Column:
    """Return a ``weight`` column with the class weight for each row's label."""
    return F.expr(
        f"if(liked = 1, {double(weights[1])}, {double(weights[0])}) AS weight"
    )


def _with_model_inputs(tracks: DataFrame, components: Components) -> DataFrame:
    pca_scores = F.array(*components.names)
    input_columns = {
        "_input": pca_scores,
        "features": array_to_vector(pca_scores),
        "_cell": components.grid_cell(),
    }
    return components.project(tracks).withColumns(input_columns).drop(*components.names)


def _materialize_sorted(
    examples: DataFrame, num_partitions: int, sort_columns: list[str]
) -> DataFrame:
    """Repartition, sort and materialize the examples in a deterministic order.

    Spark ML samples by row position, so this makes the model independent of the input file layout
    and cluster size, and ensures that a recomputed task samples the same rows.
    """
    repartitioned = examples.repartition(num_partitions, "track_id")
    return materialize(
        repartitioned.sortWithinPartitions(*sort_columns).drop("track_id", "_cell")
    )


def _fit_classifier(
    examples: DataFrame,
    rows: int,
    num_features: int,
    learner: Learner,
    seed: int,
    fits: int,
) -> Classifier:
    """Fit each sub-model on all examples, with enough concurrency to saturate the cores."""
    spark = examples.sparkSession
    parts = learner.parts(rows)
    if len(parts) == 1:
        sorted_examples = _materialize_sorted(
            examples, learner.training_tasks(rows, fits), ["track_id"]
        )
    else:
        # A large forest's histograms exceed the CPU cache. Similar tracks reach the same nodes,
        # so sorting by Z-order cell improves cache locality.
        num_partitions = max(
            min_training_partitions(rows, part.trees) for part in parts
        )
        sorted_examples = _materialize_sorted(
            examples, num_partitions, ["_cell", "track_id"]
        )

    def fit_part(index: int) -> Classifier:
        estimator = parts[index].estimator(num_features, seed + index * _SEED_STEP)
        model = estimator.setParams(labelCol="liked", weightCol="weight").fit(
            sorted_examples
        )
        # Disable unused output columns: each is a separate UDF that serializes the whole model.
        model.setRawPredictionCol("").setPredictionCol("")
        return model.setProbabilityCol(
            f"probability_{index}" if index else "probability"
        )

    if len(parts) == 1:
        return fit_part(0)
    with JobPool(
        spark, 1 + math.ceil(spark.sparkContext.defaultParallelism / num_partitions)
    ) as pool:
        return PipelineModel(list(pool.map(fit_part, range(len(parts)))))


@dataclass(frozen=True)
class LikeModel:
    """A PCA projection and a classifier trained on it, with optional feature scaling parameters."""

    name: str
    components: Components
    classifier: Classifier
    weights: ClassWeights
    scaling: Scaling | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        counts: ClassCounts,
        components: Components,
        learner: Learner,
        seed: int,
        fits: int = 1,
    ) -> "LikeModel":
        """Train on standardized tracks, using class weights derived from ``counts``.

        ``fits`` is the number of models that the job trains concurrently.
        """
        weights = learner.class_weights(counts)
        if not components.names:
            raise ValueError("training needs at least one feature that varies")
        examples = _with_model_inputs(train, components).select(
            "track_id", "_cell", "liked", "features", class_weight_column(weights)
        )
        classifier = _fit_classifier(
            examples, sum(counts), len(components.names), learner, seed, fits
        )
        return cls(
            learner.name, components, classifier, weights, Scaling.of_handoff(train)
        )

    def _parts(self) -> list[tuple[Classifier, float]]:
        """Return each sub-model with its fraction of the total tree count."""
        if not isinstance(self.classifier, PipelineModel):
            return [(self.classifier, 1.0)]
        total_trees = sum(part.getNumTrees for part in self.classifier.stages)
        return [
            (part, part.getNumTrees / total_trees) for part in self.classifier.stages
        ]

    @cached_property
    def _scorer(self) -> BatchScorer:
        return BatchScorer(self.classifier)

    def importances(self) -> np.ndarray:
        """Return the normalized gain-based feature importance of each principal component."""
        return sum(
            part.featureImportances.toArray() * weight for part, weight in self._parts()
        )

    def examples(self, tracks: DataFrame) -> DataFrame:
        """Convert standardized tracks to training format: label, feature vector and weight."""
        with_inputs = _with_model_inputs(tracks, self.components)
        return with_inputs.select(
            "liked", "features", class_weight_column(self.weights)
        )

    def losses(self, tracks: DataFrame) -> list[float]:
        """Return a GBT model's weighted mean log loss on standardized tracks after each iteration."""
        examples = _with_model_inputs(tracks, self.components).select(
            "liked", "_input", class_weight_column(self.weights)
        )
        return self._scorer.losses(examples, "_input")

    def score(self, tracks: DataFrame) -> DataFrame:
        """Add ``like_probability`` and ``predicted_liked`` to standardized tracks, keeping row order."""
        return self._predict(_with_model_inputs(tracks, self.components))

    def score_in_any_order(self, tracks: DataFrame) -> DataFrame:
        """Like ``score``, but may sort similar tracks together to speed up large forests."""
        inputs = _with_model_inputs(tracks, self.components)
        if isinstance(self.classifier, PipelineModel) and not tracks.isStreaming:
            inputs = inputs.sortWithinPartitions("_cell")
        return self._predict(inputs)

    def _predict(self, inputs: DataFrame) -> DataFrame:
        return (
            self._with_probability(inputs)
            .drop("_input", "features", "_cell")
            .selectExpr("*", f"int({PREDICTED_LIKED_SQL}) AS predicted_liked")
        )

    def _with_probability(self, inputs: DataFrame) -> DataFrame:
        if isinstance(self.classifier, GBTClassificationModel):
            return inputs.withColumn(
                "like_probability", self._scorer.probability("_input")
            )
        column_weights = {
            part.getProbabilityCol(): weight for part, weight in self._parts()
        }
        mean = sum(
            vector_to_array(F.col(name))[1] * weight
            for name, weight in column_weights.items()
        )
        return (
            self.classifier.transform(inputs)
            .withColumn("like_probability", F.least(mean, F.lit(1.0)))
            .drop(*column_weights)
        )

    def score_unscaled(self, tracks: DataFrame) -> DataFrame:
        """Standardize unscaled engineered features, then score them with ``score_in_any_order``."""
        if self.scaling is None:
            raise ValueError(
                "the model was trained on a handoff that doesn't record its scaling"
            )
        return self.score_in_any_order(self.scaling.apply(tracks))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory. The metadata is populated last as a commit marker."""
        write_json_document(spark, f"{path}/model.json", {})
        self.classifier.write().overwrite().save(f"{path}/classifier")
        metadata = {
            "name": self.name,
            "in_parts": isinstance(self.classifier, PipelineModel),
            "weights": self.weights,
            "components": asdict(self.components),
            "scaling": self.scaling and self.scaling.moments,
        }
        write_json_document(spark, f"{path}/model.json", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return bool(read_json_document(spark, f"{path}/model.json"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LikeModel":
        """Load a model written by ``save``."""
        metadata = read_json_document(spark, f"{path}/model.json")
        if not metadata:
            raise FileNotFoundError(f"no complete model at {path}")
        is_pipeline = metadata.get("in_parts")
        classifier_cls = (
            PipelineModel if is_pipeline else CLASSIFIER_TYPES[metadata["name"]]
        )
        return cls(
            name=metadata["name"],
            components=Components(**metadata["components"]),
            classifier=classifier_cls.load(f"{path}/classifier"),
            weights=tuple(metadata["weights"]),
            scaling=metadata["scaling"] and Scaling(metadata["scaling"]),
        )
