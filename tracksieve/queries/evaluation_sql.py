"""DuckDB reference SQL for the evaluation queries."""

from tracksieve.queries.shared_sql import AUC_SQL, F1_SQL, WITH_SCORES, with_mid_ranks

CONFUSION_COUNTS = f"""{WITH_SCORES}
SELECT run_date, model_name, cell // 2 AS liked, cell % 2 AS predicted_liked, tracks
FROM (SELECT run_date, model_name, cell, count(*) FILTER (2 * liked + predicted = cell) AS tracks
      FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM counted)
      GROUP BY run_date, model_name, cell)"""

CLASS_REPORT = f"""{WITH_SCORES},
shares AS (
    SELECT run_date, model_name, ['Not Liked', 'Liked'][class + 1] AS row_name,
           coalesce(avg((liked = class)::INTEGER) FILTER (predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INTEGER) FILTER (liked = class), 0) AS r,
           count(*) FILTER (liked = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM counted)
    GROUP BY run_date, model_name, class),
classes AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM shares)
SELECT run_date, model_name, row_name, p AS precision_score, r AS recall_score, f1, support
FROM classes
UNION ALL
SELECT run_date, model_name, 'accuracy', NULL, NULL, avg((liked = predicted)::INTEGER), count(*)
FROM counted GROUP BY ALL
UNION ALL
SELECT run_date, model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT run_date, model_name, 'weighted avg', sum(p * support) / sum(support),
       sum(r * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL"""

ROC_POINTS = f"""{WITH_SCORES},
points AS (
    SELECT run_date, model_name, dense_rank() OVER down AS point_no, like_probability AS threshold,
           (sum(liked) OVER down)::BIGINT AS true_positives,
           (sum(1 - liked) OVER down)::BIGINT AS false_positives
    FROM counted
    WINDOW down AS (PARTITION BY run_date, model_name ORDER BY like_probability DESC)
    UNION
    SELECT run_date, model_name, 0, NULL, 0, 0 FROM counted)
SELECT *, true_positives / nullif(max(true_positives) OVER curve, 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER curve, 0) AS fpr
FROM points WINDOW curve AS (PARTITION BY run_date, model_name)"""

ROC_CORNER_POINTS = f"""
SELECT * FROM ({ROC_POINTS})
WINDOW along AS (PARTITION BY run_date, model_name ORDER BY point_no)
QUALIFY point_no <= 1 OR lead(point_no) OVER along IS NULL
     OR lag(true_positives) OVER along + lead(true_positives) OVER along != 2 * true_positives
     OR lag(false_positives) OVER along + lead(false_positives) OVER along != 2 * false_positives"""

RUN_MANIFESTS = f"""{WITH_SCORES},
metrics AS (
    SELECT run_date, model_name, {F1_SQL} AS f1, {AUC_SQL} AS auc
    FROM {with_mid_ranks("counted", "run_date, model_name", "like_probability")} GROUP BY ALL)
SELECT run_date,
       round(max(f1) FILTER (model_name = 'random_forest'), 4) AS random_forest_f1,
       round(max(auc) FILTER (model_name = 'random_forest'), 4) AS random_forest_auc_roc,
       round(max(f1) FILTER (model_name = 'gbt'), 4) AS gbt_f1,
       round(max(auc) FILTER (model_name = 'gbt'), 4) AS gbt_auc_roc,
       first(model_name ORDER BY f1 DESC, model_name)
           FILTER (model_name IN ('gbt', 'random_forest')) AS best_model
FROM metrics GROUP BY run_date"""

CV_SUMMARY = f"""
SELECT *, avg(f1) OVER folds AS mean_f1, stddev_pop(f1) OVER folds AS std_f1
FROM (SELECT run_date, model_name, fold_no, count(*) AS tracks, {F1_SQL} AS f1
      FROM (SELECT *, (like_probability > 0.5)::INTEGER AS predicted
            FROM fold_scores WHERE like_probability BETWEEN 0 AND 1)
      GROUP BY ALL)
WINDOW folds AS (PARTITION BY run_date, model_name)"""

METRICS_BY_GENRE = f"""{WITH_SCORES}
SELECT run_date, model_name, track_genre, count(*) AS tracks, sum(liked)::BIGINT AS liked_tracks,
       sum(predicted)::BIGINT AS predicted_tracks, {F1_SQL} AS f1, {AUC_SQL} AS auc_roc
FROM {with_mid_ranks("counted", "run_date, model_name, track_genre", "like_probability")}
GROUP BY ALL"""

DECISION_THRESHOLD_SWEEP = f"""{WITH_SCORES},
decisions AS (
    SELECT run_date, model_name, cutoff_pct, liked,
           (like_probability > cutoff_pct / 100)::INTEGER AS predicted
    FROM (SELECT *, unnest(range(1, 100))::INTEGER AS cutoff_pct FROM counted)),
sweep AS (
    SELECT run_date, model_name, cutoff_pct, sum(predicted)::BIGINT AS passed,
           sum(predicted * liked)::BIGINT AS true_positives,
           coalesce(avg(liked) FILTER (predicted = 1), 0) AS precision_score,
           coalesce(avg(predicted) FILTER (liked = 1), 0) AS recall_score, {F1_SQL} AS f1
    FROM decisions GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY run_date, model_name ORDER BY f1 DESC, cutoff_pct) = 1
              AS best_cutoff
FROM sweep"""

PROBABILITY_CALIBRATION = f"""{WITH_SCORES}
SELECT run_date, model_name, least(floor(like_probability * 10), 9)::INTEGER AS bin_no,
       count(*) AS tracks, sum(liked)::BIGINT AS liked_tracks,
       avg(like_probability) AS mean_probability, avg(liked) AS like_rate,
       avg((like_probability - liked) ** 2) AS mean_squared_error
FROM counted GROUP BY ALL"""
