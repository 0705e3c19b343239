"""Streaming jobs for the track update feed.

Updates and their duplicates can arrive arbitrarily late, so no job sets a watermark: it would drop
late rows or miss late duplicates. The trade-off is one key in the state store per update.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tracksieve.models.like_model import LikeModel
from tracksieve.operators.cleaning import cast_fields, cast_fields_with_original
from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.updates import faulty_field, newest, valid_updates
from tracksieve.plans.releases import SCORE_COLUMNS
from tracksieve.rules import LIKED_POPULARITY_THRESHOLD
from tracksieve.schema import DERIVED_FEATURES, FEED_SCHEMA, TRACK_FIELDS
from tracksieve.session import create_small_dataframe
from tracksieve.sources.published import PublishedTable
from tracksieve.streaming.leaderboard import TRACKED_COLUMNS, Leaderboard
from tracksieve.streaming.runtime import StreamJobConfig

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"

_ENGINEERED_COLUMNS = ("liked", "engagement_score", *DERIVED_FEATURES)
_ACCEPTED_COLUMNS = ("update_id", "fetched_at", *TRACK_FIELDS, *_ENGINEERED_COLUMNS)
_SCORED_SCHEMA = """update_id bigint, track_id string, liked int, engagement_score double,
                    like_probability double, predicted_liked int"""


def _validate_updates(updates: DataFrame) -> DataFrame:
    validated_df = add_engineered_features(
        cast_fields_with_original(updates)
    ).withColumn("field_name", faulty_field())
    return validated_df.selectExpr(
        *_ACCEPTED_COLUMNS,
        "arrived_at",
        "field_name",
        "if(field_name IS NULL, NULL, original) AS original",
        "if(field_name IS NULL, 'accepted', 'quarantined') AS status",
    )


def start_ingest(job: StreamJobConfig) -> StreamingQuery:
    """Deduplicate updates and append each one as either accepted or quarantined.

    Both statuses are partitions of one table, so each batch commits them atomically.
    """

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        job.append(_validate_updates(updates), batch_id, "status")

    return job.on_new_rows(FEED_SCHEMA, "update_id", process_batch)


def _read_updates_by_status(job: StreamJobConfig, status: str) -> DataFrame:
    schema = _validate_updates(
        create_small_dataframe(job.spark, [], FEED_SCHEMA)
    ).schema
    return job.read_appended(schema).filter(F.col("status") == status)


def read_accepted_updates(job: StreamJobConfig) -> DataFrame:
    """Read valid updates written by ``start_ingest``, with typed fields and engineered features."""
    return _read_updates_by_status(job, "accepted").select(*_ACCEPTED_COLUMNS)


def read_quarantined_updates(job: StreamJobConfig) -> DataFrame:
    """Read invalid updates written by ``start_ingest``, with raw values and the failing field."""
    return _read_updates_by_status(job, "quarantined").select(
        "update_id", "fetched_at", "arrived_at", "field_name", "original.*"
    )


def start_top_list(job: StreamJobConfig) -> StreamingQuery:
    """Maintain a leaderboard of currently liked tracks, ranked by engagement score.

    The state holds the latest record per track, so stale late arrivals have no effect. Each batch
    emits only the tracks present in its input.
    """
    updates = add_engineered_features(
        valid_updates(job.read_source(FEED_SCHEMA))
    ).select(*TRACKED_COLUMNS)
    return job.on_change(
        newest(updates), Leaderboard(job.table_path, job.output).absorb
    )


def start_daily_audit(job: StreamJobConfig) -> StreamingQuery:
    """Maintain one row per fetch date with its volume, late rows, rejects and class balance."""
    is_valid = faulty_field().isNull()
    metric_conditions = {
        "updates": F.lit(True),
        "late_updates": F.expr(f"arrived_at > fetched_at + {LATE_ARRIVAL_THRESHOLD}"),
        "valid_updates": is_valid,
        "rejected_updates": ~is_valid,
        "liked_updates": is_valid & (F.col("popularity") > LIKED_POPULARITY_THRESHOLD),
    }

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        audit_table = PublishedTable(updates.sparkSession, job.table_path)
        version = audit_table.current()
        if version and version.note == batch_id:
            return
        counts = cast_fields(updates.filter("fetched_at IS NOT NULL")).select(
            F.expr("date(fetched_at) AS fetch_date"),
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        if version:
            counts = counts.unionByName(audit_table.read().drop("liked_pct"))
        daily_counts = counts.groupBy("fetch_date").agg(
            *(F.sum(name).alias(name) for name in metric_conditions)
        )
        liked_pct = "try_divide(100 * liked_updates, valid_updates) AS liked_pct"
        audit_table.replace(daily_counts.selectExpr("*", liked_pct), note=batch_id)

    return job.on_new_rows(FEED_SCHEMA, "update_id", process_batch)


def start_scoring(job: StreamJobConfig, model_path: str) -> StreamingQuery:
    """Deduplicate updates, score the valid ones with a saved model and append the results.

    The first run pins a copy of the model next to the checkpoint. Restarts load that copy, so
    retraining at ``model_path`` cannot mix scores from different models in one table.
    """
    pinned_model_path = f"{job.output}/model"
    if LikeModel.is_saved(job.spark, pinned_model_path):
        model = LikeModel.load(job.spark, pinned_model_path)
    else:
        model = LikeModel.load(job.spark, model_path)
        model.save(job.spark, pinned_model_path)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        scored_df = model.score_unscaled(
            add_engineered_features(valid_updates(updates))
        )
        job.append(scored_df.select("update_id", "track_id", *SCORE_COLUMNS), batch_id)

    return job.on_new_rows(FEED_SCHEMA, "update_id", process_batch)


def read_scored_updates(job: StreamJobConfig) -> DataFrame:
    """Read the scored updates written by ``start_scoring``."""
    return job.read_appended(StructType.fromDDL(_SCORED_SCHEMA))
