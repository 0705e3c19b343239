"""Random forest and GBT configurations, class weighting, and training settings."""

import math
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from tracksieve.operators.splitting import ClassCounts
from tracksieve.rules import (
    GBT_MODEL,
    NUM_COMPONENTS,
    NUM_FOLDS,
    RANDOM_FOREST_MODEL,
    SEED,
    TEST_SIZE,
)

# Sample weights as (not liked, liked).
ClassWeights = tuple[float, float]

# Per-task limits: a task caches its rows, plus about 16 bytes per row for each tree being trained.
TASK_ROWS = 1_000_000
TASK_ROW_TREES = 10_000_000
# A forest that is too large for one task is trained as sub-forests of at most this many trees.
PART_TREES = 25
# Up to this many tasks, the overhead is too small to justify reducing parallelism.
_FEW_TASKS = 4


def min_training_partitions(rows: int, concurrent_trees: int) -> int:
    """Return the smallest power-of-two partition count that satisfies the per-task cache limits."""
    min_partitions = max(1, rows / TASK_ROWS, rows * concurrent_trees / TASK_ROW_TREES)
    return 2 ** math.ceil(math.log2(min_partitions))


def _num_training_partitions(
    rows: int, concurrent_trees: int, rows_per_histogram: int, fits: int
) -> int:
    """Choose a partition count within the cache limits, as a power of two to fill whole task waves.

    Each pass scans the rows and then merges one histogram per task. If a histogram costs as much
    as ``rows_per_histogram`` rows, the total cost is lowest at ``sqrt(rows / rows_per_histogram)``
    tasks. Concurrent ``fits`` share the cores, so that task count is divided among them.
    """
    single_fit_tasks = math.sqrt(rows / rows_per_histogram)
    exponent = round(
        math.log2(max(2, min(single_fit_tasks, _FEW_TASKS), single_fit_tasks / fits))
    )
    return max(2**exponent, min_training_partitions(rows, concurrent_trees))


def _require_both_classes(counts: ClassCounts) -> None:
    if not all(counts):
        raise ValueError(
            "training needs both classes, but there are "
            f"{counts.liked} liked and {counts.not_liked} not-liked train tracks"
        )


def compute_balanced_weights(counts: ClassCounts) -> ClassWeights:
    """Return class weights that give both classes equal total weight, with a mean row weight of 1."""
    _require_both_classes(counts)
    return sum(counts) / (2 * counts.not_liked), sum(counts) / (2 * counts.liked)


@dataclass(frozen=True)
class Forest:
    """Configuration for a random forest with balanced class weights."""

    name: ClassVar[str] = RANDOM_FOREST_MODEL
    # Each concurrent fit caches its own copy of the training set, at up to a few kilobytes per row.
    cached_tracks_per_core: ClassVar[int] = 250_000

    trees: int = 200
    depth: int = 12
    min_split_rows: int = 10

    def class_weights(self, counts: ClassCounts) -> ClassWeights:
        """Return balanced class weights for the given training class counts."""
        return compute_balanced_weights(counts)

    def parts(self, rows: int) -> list["Forest"]:
        """Split the trees into sub-forests, each to be trained on the full dataset.

        Every task builds and sends a histogram for every active node. Training fewer trees at once
        lets a task hold more rows, which greatly reduces the histogram count and shrinks the cache.
        """
        num_parts = (
            math.ceil(self.trees / PART_TREES)
            if rows * self.trees > TASK_ROW_TREES
            else 1
        )
        return [
            replace(self, trees=(self.trees + i) // num_parts) for i in range(num_parts)
        ]

    def training_tasks(self, rows: int, fits: int = 1) -> int:
        """Return the training partition count. All trees train at once, so per-row cost is high."""
        return _num_training_partitions(
            rows, self.trees, rows_per_histogram=500, fits=fits
        )

    def estimator(self, num_features: int, seed: int) -> RandomForestClassifier:
        """Build the Spark ML estimator for the given number of features."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            # Spark limits child size, so requiring half per child keeps smaller nodes from splitting.
            minInstancesPerNode=math.ceil(self.min_split_rows / 2),
            featureSubsetStrategy=str(math.isqrt(num_features)),
            # Cache each row's node IDs to avoid sending the trees to the executors on every pass.
            cacheNodeIds=True,
            seed=seed,
        )


@dataclass(frozen=True)
class Boosting:
    """Configuration for gradient-boosted trees with logistic loss, one tree per boosting round."""

    name: ClassVar[str] = GBT_MODEL
    # Trees are trained one at a time, so a cached row takes only a few hundred bytes.
    cached_tracks_per_core: ClassVar[int] = 2_000_000

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8

    def class_weights(self, counts: ClassCounts) -> ClassWeights:
        """Return class weights that scale the liked class to match the not-liked class's total."""
        _require_both_classes(counts)
        return 1.0, counts.not_liked / counts.liked

    def parts(self, rows: int) -> list["Boosting"]:
        """Return this learner unsplit, since each tree depends on the previous ones."""
        return [self]

    def training_tasks(self, rows: int, fits: int = 1) -> int:
        """Return the training partition count. Trees are trained sequentially."""
        return _num_training_partitions(rows, 1, rows_per_histogram=3_000, fits=fits)

    def estimator(self, num_features: int, seed: int) -> GBTClassifier:
        """Build the Spark ML estimator for the given number of features."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.input_share)),
            # Limit recomputation after an executor loss to this many trees.
            checkpointInterval=10,
            seed=seed,
        )


Learner = Forest | Boosting
# A PipelineModel represents a single random forest, with one sub-forest per stage.
Classifier = RandomForestClassificationModel | GBTClassificationModel | PipelineModel
CLASSIFIER_TYPES = {
    RANDOM_FOREST_MODEL: RandomForestClassificationModel,
    GBT_MODEL: GBTClassificationModel,
}


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    ``concurrent_fits`` is the number of models trained in parallel. If unset, it is derived from
    the learner and the tracks per core: small fits share the cluster, and large ones run alone.
    """

    forest: Forest = Forest()
    boosting: Boosting = Boosting()
    components: int = NUM_COMPONENTS
    test_size: float = TEST_SIZE
    folds: int = NUM_FOLDS
    seed: int = SEED
    concurrent_fits: int | None = None

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, not {self.folds}"
            )


DEFAULT_SETTINGS = TrainingSettings()
