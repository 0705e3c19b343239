"""End-to-end CLI tests, from a synthetic catalog to recommendations."""

import json
from datetime import date

import pandas as pd
import pytest

from tests.helpers import assert_same_table, read_csv_rows
from tracksieve.cli import build_parser, main
from tracksieve.queries.evaluation import cv_summary, run_manifests
from tracksieve.queries.ranking import recommend_with_best_model
from tracksieve.sources.published import PublishedTable
from tracksieve.sources.synthetic import generate_synthetic_catalog
from tracksieve.sources.tables import read_features, table_path

FAST_TRAINING_ARGS = "--boosting-trees 2 --boosting-depth 2 --forest-trees 2 --forest-depth 2 --folds 2".split()


@pytest.fixture
def tracksieve(spark):
    """Run a CLI command using the test SparkSession."""

    def run_command(*argv):
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.action(spark, args)

    return run_command


def test_ingest_train_and_score(tracksieve, odd, tmp_path):
    raw_dir = tmp_path / "raw"
    handoff_dir = tmp_path / "handoff"
    output_dir = tmp_path / "output"
    tracksieve(
        "ingest",
        raw_dir,
        handoff_dir,
        "--synthetic",
        600,
        "--quarantine",
        tmp_path / "dropped",
    )
    assert (
        len(pd.read_parquet(handoff_dir)),
        len(pd.read_parquet(tmp_path / "dropped")),
    ) == (600, 0)

    tracksieve("train", handoff_dir, output_dir, "--components", 3, *FAST_TRAINING_ARGS)
    manifest = json.loads((output_dir / "run_manifest.json").read_text())
    assert (manifest["pca_components"], manifest["cv_folds"]) == (3, 2)
    assert read_csv_rows(output_dir / "top_recommendations")

    tracksieve(
        "score",
        raw_dir,
        table_path(odd, "track_updates"),
        output_dir / "model",
        tmp_path / "new",
    )
    assert pd.read_parquet(tmp_path / "new").like_probability.between(0, 1).all()


def test_archived_run_reproduces_reports(tracksieve, spark, learnable, tmp_path):
    handoff_dir, output_dir, archive_dir = (
        tmp_path / name for name in ("handoff", "output", "archive")
    )
    read_features(spark, learnable).write.parquet(str(handoff_dir))
    # A depth-0 GBT cannot outperform the random forest, so the best model is not the default one.
    model_args = "--boosting-trees 1 --boosting-depth 0 --forest-trees 9 --forest-depth 3 --folds 2"
    archive_args = ["--archive", archive_dir, "--run-date", "2025-06-01"]
    tracksieve(
        "train",
        handoff_dir,
        output_dir,
        "--use-winner",
        *archive_args,
        *model_args.split(),
    )

    manifest = json.loads((output_dir / "run_manifest.json").read_text())
    [run] = run_manifests(spark, str(archive_dir)).collect()
    assert run.run_date == date(2025, 6, 1)
    assert run.best_model == manifest["best_model"] == "random_forest"
    assert run.random_forest_auc_roc == manifest["random_forest"]["auc_roc"]

    recommended_rows = (
        recommend_with_best_model(spark, str(archive_dir)).orderBy("rank_no").collect()
    )
    exported_rows = read_csv_rows(output_dir / "top_recommendations")
    assert [row.track_name for row in recommended_rows] == [
        row["track_name"] for row in exported_rows
    ]
    cv_df = cv_summary(spark, str(archive_dir)).drop("run_date", "tracks")
    assert_same_table(
        cv_df,
        spark.read.parquet(f"{output_dir}/cross_validation").select(cv_df.columns),
    )


def test_run_command_executes_both_stages(tracksieve, tmp_path):
    tracksieve(
        "run",
        tmp_path / "raw",
        tmp_path,
        "--synthetic",
        600,
        "--no-line-breaks",
        *FAST_TRAINING_ARGS,
    )
    tracksieve(
        "recommend", tmp_path / "handoff", tmp_path / "again", *FAST_TRAINING_ARGS
    )
    first_run_names, rerun_names = (
        [row["track_name"] for row in read_csv_rows(output_dir / "top_recommendations")]
        for output_dir in (tmp_path, tmp_path / "again")
    )
    assert first_run_names and first_run_names == rerun_names

    tracksieve(
        "explain", tmp_path / "handoff", tmp_path / "model", tmp_path / "explained"
    )
    row_counts = {
        path.name: len(pd.read_parquet(path))
        for path in (tmp_path / "explained").iterdir()
    }
    assert row_counts == {"importances": 8, "shuffle_importance": 11, "loss_curve": 2}


def test_recommend_handles_delivered_tracks_with_null_ids(tracksieve, odd, tmp_path):
    handoff_dir = tmp_path / "handoff"
    output_dir = tmp_path / "output"
    tracksieve(
        "ingest-deliveries",
        table_path(odd, "track_lines"),
        handoff_dir,
        tmp_path / "unusable",
    )
    tracksieve(
        "recommend", handoff_dir, output_dir, "--whole-catalog", *FAST_TRAINING_ARGS
    )
    handoff_pdf = pd.read_parquet(handoff_dir)
    assert handoff_pdf.track_id.isna().sum() > 1
    assert pd.read_parquet(output_dir / "scores").track_id.nunique() == len(handoff_pdf)


def test_stream(tracksieve, spark, odd, tmp_path):
    tracksieve(
        "stream", "hypothesis-tests", table_path(odd, "track_features"), tmp_path
    )
    assert PublishedTable(spark, f"{tmp_path}/table").read().count() == 11


def test_query(tracksieve, odd, tmp_path, capsys):
    tracksieve("query", "class_weights", odd)
    assert "balanced_weight" in capsys.readouterr().out
    tracksieve("query", "class_weights", odd, "--output", tmp_path)
    assert len(pd.read_parquet(tmp_path)) == 2


@pytest.mark.parametrize(
    "words",
    [[], ["query", "unknown", "tables"], ["--conf", "no-value", "tune", "in", "out"]],
)
def test_invalid_arguments_exit_before_spark_starts(words):
    with pytest.raises(SystemExit, match="2"):
        main(words)
