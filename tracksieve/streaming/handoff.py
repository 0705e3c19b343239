"""Streaming jobs that process handoff files incrementally."""

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracksieve.operators.hypothesis import class_moments, rounded_tests
from tracksieve.schema import feature_columns
from tracksieve.streaming.runtime import StreamJobConfig


def start_hypothesis_tests(
    job: StreamJobConfig, schema: StructType | str
) -> StreamingQuery:
    """Maintain hypothesis tests of liked vs. not-liked tracks over all files processed so far.

    The state holds one row of moments per class, so each file is read only once.
    """
    tracks = job.read_source(schema)
    features = feature_columns(tracks)
    moments = class_moments(tracks, features)
    return job.publish(moments, lambda state_df: rounded_tests(state_df, features))
