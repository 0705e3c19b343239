"""Apply a saved scaler or model to new releases without refitting."""

from pyspark.sql import DataFrame

from tracksieve.models.like_model import LikeModel
from tracksieve.operators.scaling import Scaling
from tracksieve.operators.updates import new_releases
from tracksieve.schema import HANDOFF_COLUMNS
from tracksieve.sources.files import overwrite_parquet

SCORE_COLUMNS = ("liked", "engagement_score", "like_probability", "predicted_liked")


def prepare_releases(
    feed: DataFrame, catalog: DataFrame, scaler_path: str, output_path: str
) -> DataFrame:
    """Scale tracks not yet in the catalog, write them with the handoff schema and return them."""
    scaler = Scaling.load(feed.sparkSession, scaler_path)
    scaled = scaler.apply(new_releases(feed, catalog))
    return overwrite_parquet(scaled.select(*HANDOFF_COLUMNS, "update_id"), output_path)


def score_releases(feed: DataFrame, catalog: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to score tracks not yet in the catalog."""
    model = LikeModel.load(feed.sparkSession, model_path)
    scored = model.score_unscaled(new_releases(feed, catalog))
    return scored.select("track_id", "update_id", *SCORE_COLUMNS)
