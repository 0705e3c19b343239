"""Logistic regression baseline for the tree models."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import quoted
from tracksieve.models.learners import compute_balanced_weights
from tracksieve.models.like_model import class_weight_column
from tracksieve.operators.splitting import Split
from tracksieve.schema import feature_columns, feature_name
from tracksieve.session import create_small_dataframe

DEFAULT_REG_PARAM = 0.001

_ODDS_RATIO_SCHEMA = "term string, odds_ratio double"


def compute_odds_ratios(
    split: Split, l2_penalty: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Return the odds ratio of a like per unit increase in each feature, holding the others fixed.

    The fit minimizes the class-balanced mean log loss plus ``l2_penalty`` times the sum of the
    squared coefficients. The result is empty if the training set is missing a class.
    """
    spark = split.tracks.sparkSession
    if not all(split.train_rows):
        return create_small_dataframe(spark, [], _ODDS_RATIO_SCHEMA)
    columns = feature_columns(split.tracks)
    examples = split.train.select(
        "liked",
        class_weight_column(compute_balanced_weights(split.train_rows)),
        array_to_vector(F.array(*map(quoted, columns))).alias("features"),
    )
    model = LogisticRegression(
        labelCol="liked",
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=0.0,
        maxIter=500,
    ).fit(examples)
    terms = [
        ("intercept", model.intercept),
        *zip(map(feature_name, columns), model.coefficients),
    ]
    return create_small_dataframe(
        spark, ((term, math.exp(coef)) for term, coef in terms), _ODDS_RATIO_SCHEMA
    )
