"""Result comparison helpers and brute-force reference implementations."""

import csv
import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tracksieve.queries.shared_sql import with_split


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if re.search(rf"\b{path.stem}\b", sql):
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Like ``run_sql``, but return a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def read_features_with_split(data_dir: str) -> pd.DataFrame:
    """Read ``track_features`` with each track's ``split_name``, ordered by ``track_id``."""
    return sql_frame(
        data_dir, f"SELECT * FROM {with_split('track_features')} ORDER BY track_id"
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: repr([row[name] for name in sort_columns])
    )


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual_table = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, _type_name(field.type)) for field in actual_table.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        for name, value in expected_row.items():
            if isinstance(value, float) and row[name] is not None:
                is_equal = math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-10)
            else:
                is_equal = row[name] == value
            assert (
                is_equal
            ), f"{name}: got {row[name]!r} instead of {value!r} in {expected_row}"


def brute_force_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def f1(labels, predictions) -> float:
    """Return the F1 score of the positive (liked) class, or 0 if it is undefined."""
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def read_csv_rows(directory: Path) -> list[dict]:
    """Read the rows of all CSV files in a directory using Python's ``csv`` module."""
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_file_mtimes(directory: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }


def failing(table: DataFrame) -> DataFrame:
    """Add a filter that raises an error, so that any job evaluating the DataFrame fails."""
    return table.where(
        "isnull(raise_error(concat('stopped in task ', spark_partition_id())))"
    )


def get_physical_plan(table: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()
