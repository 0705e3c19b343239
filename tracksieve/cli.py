"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracksieve.models.learners import (
    DEFAULT_SETTINGS,
    Boosting,
    Forest,
    TrainingSettings,
)
from tracksieve.models.store import serving_path
from tracksieve.models.tuning import tune
from tracksieve.operators.neighbors import SearchSettings, find_nearest_liked_tracks
from tracksieve.plans import catalog, ingest, promotion, recommend, releases
from tracksieve.plans.explain import explain_model
from tracksieve.plans.training import archive_run, run_training
from tracksieve.queries.index import all_queries
from tracksieve.schema import FEED_SCHEMA
from tracksieve.session import build_session
from tracksieve.sources.csv_files import read_catalog_csv, read_catalog_records
from tracksieve.sources.files import contains_data, overwrite_parquet
from tracksieve.sources.handoff import read_handoff, require_committed_handoff
from tracksieve.sources.synthetic import DEFAULT_NUM_TRACKS, generate_synthetic_catalog
from tracksieve.streaming import feed
from tracksieve.streaming.handoff import start_hypothesis_tests
from tracksieve.streaming.runtime import StreamJobConfig

Arguments = argparse.Namespace

_FEED_STREAMS = {
    "ingest": feed.start_ingest,
    "top-tracks": feed.start_top_list,
    "daily-audit": feed.start_daily_audit,
}
_PATH_ARG_HELP = {
    "raw": "the raw catalog: a CSV file, or a folder of them",
    "files": "a folder of CSV files, each with a header of its own",
    "lines": "a Parquet table of delivered records: file_id, line_no, line_text",
    "feed": "the Parquet feed of later fetches",
    "handoff": "the Parquet table of standardized features",
    "catalog": "the folder of the stored clean catalog",
    "model": "the folder of a saved model",
    "models": "the folder of all model versions, which also names the one in service",
    "source": "the folder in which Parquet files arrive",
    "tables": "a folder with raw_tracks.parquet and the other input tables",
    "output": "the folder for the results",
}
_SETTING_DEFAULTS = {
    "--forest-trees": DEFAULT_SETTINGS.forest.trees,
    "--forest-depth": DEFAULT_SETTINGS.forest.depth,
    "--boosting-trees": DEFAULT_SETTINGS.boosting.trees,
    "--boosting-depth": DEFAULT_SETTINGS.boosting.depth,
    "--learning-rate": DEFAULT_SETTINGS.boosting.learning_rate,
    "--components": DEFAULT_SETTINGS.components,
    "--test-size": DEFAULT_SETTINGS.test_size,
    "--folds": DEFAULT_SETTINGS.folds,
    "--seed": DEFAULT_SETTINGS.seed,
}


def _settings(args: Arguments) -> TrainingSettings:
    return TrainingSettings(
        forest=Forest(args.forest_trees, args.forest_depth),
        boosting=Boosting(args.boosting_trees, args.boosting_depth, args.learning_rate),
        components=args.components,
        test_size=args.test_size,
        folds=args.folds,
        seed=args.seed,
    )


def _get_synthetic_fallback(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Return a synthetic catalog if one is requested and no raw data exists, otherwise None."""
    if args.synthetic and not contains_data(spark, args.raw):
        return generate_synthetic_catalog(spark, args.synthetic)
    return None


def _read_raw_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_catalog_csv(spark, args.raw, args.multi_line)


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(args.feed)


def _read_completed_handoff(spark: SparkSession, args: Arguments) -> DataFrame:
    require_committed_handoff(spark, args.handoff)
    return read_handoff(spark, args.handoff)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Clean, label and standardize a raw catalog for training."""
    ingest.ingest_csv(
        spark,
        args.raw,
        args.handoff,
        _get_synthetic_fallback(spark, args),
        args.multi_line,
    )
    if args.quarantine:
        records_df = read_catalog_records(spark, args.raw, args.multi_line)
        ingest.quarantine_rejects(records_df, args.quarantine)


def _ingest_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Ingest delivered CSV files whose headers differ, and list the unusable ones."""
    ingest.ingest_deliveries(spark.read.parquet(args.lines), args.handoff, args.output)


def _ingest_malformed(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV files with broken quotes or differing headers, accounting for every line."""
    ingest.ingest_damaged(spark, args.files, args.handoff, args.output)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Test the features, train and evaluate both classifiers, and recommend."""
    require_committed_handoff(spark, args.handoff)
    manifest_df = run_training(
        spark, args.handoff, args.output, _settings(args), args.use_winner
    )
    manifest_df.show(truncate=False, vertical=True)
    if args.archive:
        archive_run(spark, args.output, args.archive, args.run_date)


def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Train only the boosted model, and export its top list."""
    handoff_df = _read_completed_handoff(spark, args)
    settings = _settings(args)
    if args.whole_catalog:
        recommend.recommend_from_all(handoff_df, args.output, settings)
    else:
        result = recommend.recommend(
            handoff_df, f"{args.output}/top_recommendations", settings
        )
        result.model.save(spark, f"{args.output}/model")


def _find_similar(spark: SparkSession, args: Arguments) -> None:
    """List for every track the liked tracks that sound most like it."""
    settings = SearchSettings(args.count, args.recall)
    overwrite_parquet(
        find_nearest_liked_tracks(_read_completed_handoff(spark, args), settings),
        args.output,
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Go from the raw catalog to the top list, skipping stages that are already finished."""
    stages = [args.stage] if args.stage else recommend.STAGES
    fallback_df = _get_synthetic_fallback(spark, args)
    recommend.run_stages(
        spark,
        args.raw,
        args.output,
        stages,
        fallback_df,
        _settings(args),
        args.multi_line,
    )


def _tune(spark: SparkSession, args: Arguments) -> None:
    """Search model settings by cross-validated F1, and save the best model."""
    result = tune(_read_completed_handoff(spark, args))
    result.model.save(spark, f"{args.output}/model")
    overwrite_parquet(result.report, f"{args.output}/trials")


def _explain(spark: SparkSession, args: Arguments) -> None:
    """Report what a saved model relies on, and whether it overfits."""
    handoff_df = _read_completed_handoff(spark, args)
    explain_model(handoff_df, args.model, args.output, args.test_size, args.seed)


def _update_catalog(spark: SparkSession, args: Arguments) -> None:
    """Merge the feed's files that are new since the last merge into the stored catalog."""
    stored_catalog = catalog.update_catalog(
        _read_raw_catalog(spark, args), args.feed, args.catalog
    )
    if args.handoff:
        catalog.refresh_handoff(stored_catalog.read(), args.handoff)


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain with the feed merged in, and put the better of both models into service."""
    promotion.retrain(
        _read_raw_catalog(spark, args),
        _read_feed(spark, args),
        args.models,
        _settings(args),
    ).show()


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the feed's new releases with a saved model, or with a store's model in service."""
    model_path = serving_path(spark, args.model)
    scored_df = releases.score_releases(
        _read_feed(spark, args), _read_raw_catalog(spark, args), model_path
    )
    overwrite_parquet(scored_df, args.output)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, resuming from its checkpoint if there is one."""
    config = StreamJobConfig(spark, args.source, args.output, args.interval)
    if args.job == "hypothesis-tests":
        query = start_hypothesis_tests(config, spark.read.parquet(args.source).schema)
    elif args.job == "score":
        if args.model is None:
            raise ValueError("the score stream needs --model")
        query = feed.start_scoring(config, serving_path(spark, args.model))
    else:
        query = _FEED_STREAMS[args.job](config)
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries, and show or store its result."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        overwrite_parquet(result_df, args.output)
    else:
        result_df.show(args.rows)


def _add_path_args(parser: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(name, help=_PATH_ARG_HELP[name])
    if "raw" in names:
        parser.add_argument(
            "--no-line-breaks",
            dest="multi_line",
            action="store_false",
            help="promise that no raw field holds a line break, so that huge files can be split",
        )


def _add_synthetic_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--synthetic",
        type=int,
        nargs="?",
        const=DEFAULT_NUM_TRACKS,
        metavar="TRACKS",
        help=f"if the raw catalog is missing, invent one (of {DEFAULT_NUM_TRACKS} tracks by default)",
    )


def _add_setting_args(
    parser: argparse.ArgumentParser, flags: Iterable[str] = _SETTING_DEFAULTS
) -> None:
    group = parser.add_argument_group("training settings")
    for flag in flags:
        default = _SETTING_DEFAULTS[flag]
        group.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="tracksieve", description="Two-stage track recommendation on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        _add_path_args(command_parser, *path_args)
        return command_parser

    subparser = add_command("ingest", _ingest, "raw", "handoff")
    subparser.add_argument(
        "--quarantine", help="also store the dropped rows here, with the reasons"
    )
    _add_synthetic_arg(subparser)

    add_command("ingest-deliveries", _ingest_deliveries, "lines", "handoff", "output")
    add_command("ingest-damaged", _ingest_malformed, "files", "handoff", "output")

    subparser = add_command("train", _train, "handoff", "output")
    subparser.add_argument(
        "--use-winner", action="store_true", help="recommend with the better model"
    )
    subparser.add_argument(
        "--archive", metavar="TABLES", help="add the predictions to this folder"
    )
    subparser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="names the archived run",
    )
    _add_setting_args(subparser)

    subparser = add_command("recommend", _recommend, "handoff", "output")
    subparser.add_argument(
        "--whole-catalog", action="store_true", help="rank all tracks, out of fold"
    )
    _add_setting_args(subparser)

    subparser = add_command("run", _run_pipeline, "raw", "output")
    subparser.add_argument(
        "--stage", choices=recommend.STAGES, help="run only this stage"
    )
    _add_synthetic_arg(subparser)
    _add_setting_args(subparser)

    subparser = add_command("similar", _find_similar, "handoff", "output")
    subparser.add_argument(
        "--count", type=int, default=SearchSettings.count, help="tracks per list"
    )
    subparser.add_argument(
        "--recall",
        type=float,
        default=SearchSettings.recall,
        help="the recall to aim for",
    )

    add_command("tune", _tune, "handoff", "output")

    subparser = add_command("explain", _explain, "handoff", "model", "output")
    _add_setting_args(subparser, ["--test-size", "--seed"])

    subparser = add_command("update-catalog", _update_catalog, "raw", "feed", "catalog")
    subparser.add_argument(
        "--handoff", help="also rebuild this handoff from the merged catalog"
    )

    _add_setting_args(add_command("retrain", _retrain, "raw", "feed", "models"))

    add_command("score", _score, "raw", "feed", "model", "output")

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=[*_FEED_STREAMS, "score", "hypothesis-tests"])
    _add_path_args(subparser, "source", "output")
    subparser.add_argument("--model", help=_PATH_ARG_HELP["model"])
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, end when up to date"
    )

    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    _add_path_args(subparser, "tables")
    subparser.add_argument("--output", help="store the whole result here as Parquet")
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand in its own Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if malformed := [setting for setting in args.conf if "=" not in setting]:
        parser.error(f"--conf takes KEY=VALUE, not {malformed[0]}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracksieve").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        try:
            args.action(spark, args)
        except (FileNotFoundError, FileExistsError, ValueError) as error:
            parser.exit(1, f"tracksieve: {error}\n")
