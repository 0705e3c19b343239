"""Batched probability and loss computation for a fitted gradient-boosted tree model."""

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.functions import trees, vectors

# Pickle these helper modules by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(vectors)


class BatchScorer:
    """Vectorized equivalent of the classifier's scoring methods for an array column of features."""

    def __init__(self, classifier: GBTClassificationModel) -> None:
        _, *tree_dumps = re.split(r"\n *Tree \d+ ", classifier.toDebugString)
        weighted_dumps = zip(tree_dumps, classifier.treeWeights, strict=True)
        ensemble = [trees.parse_tree(dump, weight) for dump, weight in weighted_dumps]

        @F.arrow_udf("double")
        def boosted_margin(features: pa.Array) -> pa.Array:
            return pa.array(
                sum(
                    trees.iter_tree_contributions(ensemble, vectors.as_matrix(features))
                )
            )

        self._ensemble = ensemble
        self._margin = boosted_margin

    def probability(self, features_col: str) -> Column:
        """Return the probability that a track is liked. Tree outputs sum to half the log odds."""
        return 1 - 1 / (1 + F.exp(2 * self._margin(features_col)))

    def losses(self, examples: DataFrame, features_col: str) -> list[float]:
        """Return the weighted mean log loss after each tree. Requires ``liked`` and ``weight``."""
        ensemble = self._ensemble

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loss_sums, weight_sums = np.zeros((2, len(ensemble)))
            for batch in batches:
                weights = batch["weight"].to_numpy()
                signs = 1 - 2.0 * batch["liked"].to_numpy()
                contributions = trees.iter_tree_contributions(
                    ensemble, vectors.as_matrix(batch[features_col])
                )
                for tree_index, margins in enumerate(accumulate(contributions)):
                    error_logits = 2 * signs * margins
                    loss = error_logits.clip(min=0) + np.log1p(
                        np.exp(-np.abs(error_logits))
                    )
                    loss_sums[tree_index] += (weights * loss).sum()
                weight_sums += weights.sum()
            yield pa.record_batch(
                {"tree": range(len(ensemble)), "loss": loss_sums, "weight": weight_sums}
            )

        mean_losses = (
            examples.select("liked", "weight", features_col)
            .mapInArrow(sum_partition_losses, "tree bigint, loss double, weight double")
            .groupBy("tree")
            .agg(F.expr("sum(loss) / sum(weight)"))
        )
        return [loss for _, loss in sorted(mean_losses.collect())]
