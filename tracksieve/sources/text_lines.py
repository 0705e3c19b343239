"""Read and write text files as numbered raw lines, without parsing or cleaning."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksieve.operators.groups import join_lookup
from tracksieve.session import materialize, create_small_dataframe
from tracksieve.sources.files import overwrite_output

_FILE_ID_DIR_PATTERN = re.compile(r"/file_id=(-?\d+)/[^/]+$")


def write_delivered_files(records: DataFrame, path: str) -> None:
    """Write delivered records back to text files, one per ``file_id=N`` partition directory.

    Rows are deduplicated. Each file is written by a single task, after a sort that may spill.
    """
    deduped_df = records.select("file_id", "line_no", "line_text").distinct()
    sorted_df = deduped_df.repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    options = {"lineSep": "\n", "compression": "none", "maxRecordsPerFile": 0}
    overwrite_output(
        sorted_df.drop("line_no"), path, "text", partitionBy="file_id", **options
    )


def _assign_file_ids(paths: list[str]) -> list[int]:
    """Return the ``file_id=N`` values if every path has a unique one, otherwise list indices."""
    parsed_ids = [
        int(match[1]) for match in map(_FILE_ID_DIR_PATTERN.search, paths) if match
    ]
    return parsed_ids if len(set(parsed_ids)) == len(paths) else list(range(len(paths)))


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read files recursively and return their lines and a ``file_id`` to ``file_path`` lookup.

    Each line has ``file_id``, a zero-based ``line_no`` and ``line_text``. LF is the only line
    separator, and a leading byte order mark is stripped. File IDs come from ``file_id=N``
    directories, falling back to path order. Large files are split across tasks: lines are numbered
    within each split, then offset by the line counts of the preceding splits.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    indexed_lines = materialize(
        text_df.selectExpr(
            "struct(_metadata.file_path, _metadata.file_block_start) AS piece",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    split_stats = materialize(
        indexed_lines.groupBy("piece").agg(
            F.count("*").alias("size"), F.max("place").alias("last_place")
        )
    ).select("*", "piece.*")
    paths = sorted(
        row.file_path for row in split_stats.select("file_path").distinct().collect()
    )
    file_lookup = create_small_dataframe(
        spark, zip(_assign_file_ids(paths), paths), "file_id bigint, file_path string"
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("file_block_start")
    )
    split_offsets = split_stats.join(file_lookup, "file_path").select(
        "piece", "file_id", (cumulative_count - 1 - F.col("last_place")).alias("shift")
    )
    lines = join_lookup(indexed_lines, split_offsets, "piece")
    return (
        lines.selectExpr("file_id", "place + shift AS line_no", "line_text"),
        file_lookup,
    )
