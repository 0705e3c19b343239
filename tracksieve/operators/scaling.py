"""Feature standardization to zero mean and unit sample standard deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import double, quoted
from tracksieve.schema import FEATURE_PREFIX, FEATURES, feature_columns, feature_name
from tracksieve.sources.files import read_json_document, write_json_document

_METADATA_KEY = "standardized_by"

# When a value exceeds _HUGE, values up to _NEGLIGIBLE do not affect the moments at double
# precision. The scale factor is a power of two, so dividing by it is exact.
_HUGE = double(1e100)
_NEGLIGIBLE = double(1e50)
_LARGE_UNIT = double(2.0**540)


def compute_feature_stats(
    tracks: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and sample standard deviation per group and feature in a single pass.

    A constant feature has a standard deviation of exactly 0, with no rounding error from partial
    sums. Squaring very large values would overflow, so the same pass also computes the moments on
    scaled-down values, and uses those for any feature that contains such a value.
    """

    def moment_sql(agg_function: str) -> str:
        scaled_value = f"if(abs(value) <= {_NEGLIGIBLE}, 0, value / {_LARGE_UNIT})"
        return f"""if(greatest(max(value), -min(value)) > {_HUGE},
                      {agg_function}({scaled_value}) * {_LARGE_UNIT}, {agg_function}(value))"""

    values = tracks.select(
        *group_cols, F.posexplode(F.array(*FEATURES)).alias("place", "value")
    )
    if not group_cols:
        # Null placeholder rows keep every feature in the result, even if there are no tracks.
        feature_indices = tracks.sparkSession.range(len(FEATURES), numPartitions=1)
        values = values.union(feature_indices.selectExpr("int(id)", "double(NULL)"))
    return (
        values.groupBy(*group_cols, F.expr("int(place + 1) AS feature_no"))
        .agg(
            F.expr("count(value) AS tracks"),
            F.expr(f"{moment_sql('avg')} AS mean_value"),
            F.expr(
                f"{moment_sql('stddev_samp')} * int(min(value) < max(value)) AS std_dev"
            ),
        )
        .select(
            *group_cols,
            F.element_at(F.lit(list(FEATURES)), F.col("feature_no")).alias("feature"),
            "feature_no",
            "tracks",
            "mean_value",
            "std_dev",
        )
    )


@dataclass(frozen=True)
class Scaling:
    """The fitted mean and standard deviation of each feature; constant features scale to 0."""

    moments: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, tracks: DataFrame) -> "Scaling":
        """Fit the scaling on tracks with engineered features."""
        moments = {}
        for row in sorted(
            compute_feature_stats(tracks).collect(), key=lambda row: row.feature_no
        ):
            std_dev = row.std_dev or 0.0
            if not math.isfinite(std_dev):
                raise OverflowError(
                    f"the deviation of {row.feature} exceeds the largest double"
                )
            moments[row.feature] = [row.mean_value if std_dev else 0.0, std_dev]
        return cls(moments)

    @classmethod
    def of_handoff(cls, handoff: DataFrame) -> "Scaling | None":
        """Read the scaling from a handoff's column metadata, or return None if it is missing."""
        schema = handoff.schema
        moments = {
            feature_name(column): schema[column].metadata.get(_METADATA_KEY)
            for column in feature_columns(handoff)
        }
        return cls(moments) if moments and all(moments.values()) else None

    def standardized_sql(self, feature: str, value_sql: str) -> str:
        """Build SQL for the z-score of ``value_sql``, which is null for a constant feature."""
        mean, std_dev = self.moments[feature]
        if not std_dev:
            return "double(NULL)"
        # Halving is exact, and keeps the difference of two very large values from overflowing.
        return f"({value_sql} * 0.5d - {double(mean / 2)}) / {double(std_dev / 2)}"

    def apply(self, tracks: DataFrame) -> DataFrame:
        """Add a standardized ``feat_`` column for each feature.

        Each column stores its mean and standard deviation as metadata. Parquet preserves it, so a
        handoff and its scaling always stay in sync.
        """
        scaled_cols = [
            F.expr(
                self.standardized_sql(name, quoted(name)) if std_dev else "0d"
            ).alias(FEATURE_PREFIX + name, metadata={_METADATA_KEY: [mean, std_dev]})
            for name, (mean, std_dev) in self.moments.items()
        ]
        return tracks.select("*", *scaled_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling to a JSON file."""
        write_json_document(spark, path, self.moments)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load a scaling written by ``save``."""
        moments = read_json_document(spark, path)
        if moments is None:
            raise FileNotFoundError(f"no stored scaling at {path}")
        return cls(moments)
