"""Descriptive reports on the distribution of likes across features, genres and artists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksieve.functions.sql_text import double, quoted, text
from tracksieve.operators.cleaning import clean
from tracksieve.operators.features import add_engineered_features
from tracksieve.operators.groups import with_running_totals
from tracksieve.operators.roc import metrics_from_counts
from tracksieve.operators.splitting import Split
from tracksieve.rules import MAX_POPULARITY
from tracksieve.schema import feature_columns, feature_name

_NUM_DECILES = 10
# Tuned for standardized values. Other values fall into fewer bins, which is slower but correct.
_HISTOGRAM_BINS = 2_048
_BINS_PER_STDDEV = 256


def _unpivot_features(handoff: DataFrame) -> DataFrame:
    """Unpivot to one row per track and feature, with ``liked``, ``feature`` and ``value``."""
    columns = feature_columns(handoff)
    stack_args = ", ".join(
        f"{text(feature_name(name))}, double({quoted(name)})" for name in columns
    )
    return handoff.selectExpr(
        "liked", f"stack({len(columns)}, {stack_args}) AS (feature, value)"
    )


def sweep_popularity_thresholds(tracks: DataFrame) -> DataFrame:
    """Compute the class balance of cleaned tracks at every possible popularity threshold."""

    def count_where_sql(condition: str) -> str:
        return f"aggregate(histogram, 0L, (sum, bar) -> sum + if({condition}, bar.count, 0))"

    return (
        tracks.groupBy("popularity")
        .count()
        .selectExpr("collect_list(struct(popularity, count)) AS histogram")
        .selectExpr("histogram", f"explode(sequence(0, {MAX_POPULARITY})) AS threshold")
        .selectExpr(
            "threshold",
            f"{count_where_sql('bar.popularity = threshold')} AS tracks_at",
            f"{count_where_sql('bar.popularity > threshold')} AS liked_tracks",
            f"{count_where_sql('bar.popularity <= threshold')} AS other_tracks",
        )
        .selectExpr(
            "* EXCEPT (other_tracks)",
            "try_divide(100 * liked_tracks, liked_tracks + other_tracks) AS liked_pct",
            "try_divide(other_tracks, liked_tracks) AS imbalance",
        )
    )


def _decile_sql(rank_sql: str) -> str:
    return f"int(1 + {_NUM_DECILES} * ({rank_sql}) DIV tracks_total)"


def _find_boundary_bins(binned: DataFrame) -> list[int]:
    """Return the bins that span a decile boundary, at most nine per feature."""
    feature_window = Window.partitionBy("place")
    boundary_bins = (
        binned.groupBy("place", "bin")
        .count()
        .withColumn("tracks_so_far", F.sum("count").over(feature_window.orderBy("bin")))
        .withColumn("tracks_total", F.sum("count").over(feature_window))
        .filter(
            f"{_decile_sql('tracks_so_far - count')} < {_decile_sql('tracks_so_far - 1')}"
        )
    )
    return [row.bin for row in boundary_bins.collect()]


def like_rate_by_decile(handoff: DataFrame) -> DataFrame:
    """Compute the like rate in each exact decile of each feature; ties share a decile.

    A histogram pass finds the bins that contain a decile boundary. Only their values are sorted
    individually; every other bin lies within one decile and is shuffled as a single row.
    """
    columns = feature_columns(handoff)
    names_sql = ", ".join(text(feature_name(name)) for name in columns)
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    bin_sql = f"int(least(greatest(value * {_BINS_PER_STDDEV} + {_HISTOGRAM_BINS // 2}, 0), {_HISTOGRAM_BINS - 1}))"
    binned = (
        handoff.selectExpr(
            "liked", f"posexplode(array({values_sql})) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"place * {_HISTOGRAM_BINS} + {bin_sql} AS bin")
    )
    on_boundary = (
        f"bin IN ({', '.join(map(str, _find_boundary_bins(binned))) or 'NULL'})"
    )
    bin_stats = binned.groupBy(
        "place", "bin", F.expr(f"if({on_boundary}, value, 0) AS exact")
    ).agg(
        F.expr("count(*) AS tracks"),
        F.expr("sum(liked) AS liked_tracks"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    return (
        with_running_totals(bin_stats, ["place"], ["min_value"], ["tracks"])
        .groupBy(
            F.expr(f"array({names_sql})[place] AS feature"),
            F.expr(f"{_decile_sql('tracks_so_far - tracks')} AS decile"),
        )
        .agg(
            F.expr("sum(tracks) AS tracks"),
            F.expr("sum(liked_tracks) AS liked_tracks"),
            F.expr("sum(liked_tracks) / sum(tracks) AS like_rate"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )


def single_predictor_auc(split: Split) -> DataFrame:
    """Compute the test-set ROC AUC of each feature, and of the genre, as a single predictor.

    Genres are target-encoded with their like rate in the training set. One aggregation covers
    both the train and test tracks, which avoids a skewed join back to the tracks on genre.
    """
    train_rows = sum(split.train_rows)
    overall_rate = double(split.train_rows.liked / train_rows if train_rows else 0)
    genre_scores = (
        split.tracks.groupBy("track_genre")
        .agg(
            F.expr("avg(liked) FILTER (WHERE split_name = 'train') AS rate"),
            F.expr("count_if(split_name = 'test' AND liked = 1) AS positives"),
            F.expr("count_if(split_name = 'test' AND liked = 0) AS negatives"),
        )
        .selectExpr(
            "'track_genre' AS predictor",
            f"coalesce(rate, {overall_rate}) AS score",
            "positives",
            "negatives",
        )
    )
    feature_scores = _unpivot_features(split.test).selectExpr(
        "feature AS predictor",
        "value AS score",
        "liked AS positives",
        "1 - liked AS negatives",
    )
    return (
        metrics_from_counts(feature_scores.unionByName(genre_scores), ["predictor"])
        .selectExpr("predictor", f"if({train_rows} > 0, auc_roc, NULL) AS auc_roc")
        .selectExpr("*", "greatest(auc_roc, 1 - auc_roc) AS strength")
    )


def profile_genres(raw: DataFrame) -> DataFrame:
    """Aggregate likes, engagement and tempo buckets per trimmed, lowercased genre.

    A cleaned track counts once for each distinct genre among its raw rows. A track without an id
    cannot be matched to other rows, so it keeps its own genre.
    """
    genre_sql = "nullif(lower(trim(track_genre)), '')"
    track_genres = (
        raw.filter("track_id != ''")
        .selectExpr("track_id", f"{genre_sql} AS listed")
        .distinct()
    )
    return (
        add_engineered_features(clean(raw))
        .join(track_genres, "track_id", "left")
        .withColumn("genre", F.expr(f"if(track_id IS NULL, {genre_sql}, listed)"))
        .filter("genre IS NOT NULL")
        .groupBy("genre")
        .agg(
            F.count("*").alias("tracks"),
            F.sum("liked").alias("liked_tracks"),
            F.avg("popularity").alias("mean_popularity"),
            F.avg("engagement_score").alias("mean_engagement"),
            *(
                F.expr(f"count_if(tempo_bucket = {bucket}) AS {bucket_name}_tracks")
                for bucket, bucket_name in enumerate(("slow", "medium", "fast"))
            ),
        )
    )


def profile_artists(handoff: DataFrame) -> DataFrame:
    """Aggregate likes, engagement and the highest-engagement track per credited artist."""
    artists_sql = (
        "array_except(transform(split(artists, ';'), name -> trim(name)), array(''))"
    )
    return (
        handoff.selectExpr("*", f"explode({artists_sql}) AS artist")
        .groupBy("artist")
        .agg(
            F.count("*").alias("tracks"),
            F.sum("liked").alias("liked_tracks"),
            F.avg("popularity").alias("mean_popularity"),
            F.avg("engagement_score").alias("mean_engagement"),
            F.expr("min(struct(-engagement_score, track_id)).track_id AS top_track_id"),
        )
    )


def aggregate_by_genre(handoff: DataFrame) -> DataFrame:
    """Aggregate track count, likes and mean engagement per stored genre, treating empty as null."""
    return handoff.groupBy(F.expr("nullif(track_genre, '')").alias("track_genre")).agg(
        F.count("*").alias("tracks"),
        F.sum("liked").alias("liked_tracks"),
        F.avg("engagement_score").alias("mean_engagement"),
    )
