"""Skew-resistant grouping, window and join operators.

A plain window or join sends a whole group to one task. These operators either pre-aggregate each
group before the shuffle, or range-partition it into ordered slices and exchange only one summary
row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksieve.session import materialize

Order = Sequence[Column | str]

SLICE = "_slice"
BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 10_000

_PIECE = "_piece"
_ROW_OVERHEAD_BYTES = 128
_JOIN_SALTS = 65_536
_TOP_LIST_SALTS = 512


def first_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *aggregates: Column,
    last: bool = False,
) -> DataFrame:
    """Return the first (or last) row per key by ascending ``order_by``, plus any ``aggregates``.

    Partial aggregation means each task shuffles at most one row per key.
    """
    values = F.struct(*(name for name in rows.columns if name not in keys))
    selected = (F.max_by if last else F.min_by)(values, F.struct(*order_by)).alias(
        "_picked"
    )
    return (
        rows.groupBy(*keys)
        .agg(selected, *aggregates)
        .select("*", "_picked.*")
        .drop("_picked")
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_no``.

    Each task computes a local top N before the shuffle. A group's partial results are then merged
    in two stages, so that no task receives rows from every other task.
    """
    if group_cols:
        salted = rows.withColumn("_salt", F.spark_partition_id() % _TOP_LIST_SALTS)
        candidates = _rank_and_limit(
            salted, [*group_cols, "_salt"], order_by, count
        ).drop("_salt", "rank_no")
    else:
        candidates = rows.orderBy(*order_by).limit(count)
    return _rank_and_limit(candidates, group_cols, order_by, count)


def _rank_and_limit(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(f"rank_no <= {count}")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt: Column | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, broadcasting it if it is small enough.

    For skewed keys, pass a ``salt``: an integer column that varies among the rows of a key.
    If the lookup has a column with each key's row count, pass its name as ``weight`` to salt only
    the hot keys. Otherwise an extra pass finds the distinct salts of each key.
    """
    lookup = materialize(lookup)
    size_bytes, total_weight = lookup.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})",
        f"sum({weight or 1})",
    ).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key, "left")
    if salt is None:
        return rows.join(lookup, key, "left")
    if weight is None:
        salted = rows.withColumn("_salt", F.pmod(salt, F.lit(_JOIN_SALTS)))
        salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    else:
        # A hot key has over 1/_JOIN_SALTS of the rows, so there are fewer than _JOIN_SALTS of them.
        num_salts = F.ceil(
            F.col(weight) / max(ROWS_PER_SALT, total_weight / _JOIN_SALTS)
        )
        hot_keys = F.broadcast(
            lookup.select(key, num_salts.alias("_salt")).filter("_salt > 1")
        )
        salted = rows.join(hot_keys, key, "left").withColumn(
            "_salt", F.pmod(salt, F.coalesce("_salt", F.lit(1)))
        )
        salted_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def assign_range_slices(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows into similarly sized slices, numbered in sort order in ``SLICE``.

    The boundaries are sampled and differ between evaluations, so materialize the result before
    reusing it. Tied rows share a slice, so ``order_by`` should be unique within a group.
    """
    return rows.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def _piece(group_cols: Sequence[str]) -> Column:
    """Build the join key for a (group, slice) pair. Using a struct makes the join null-safe."""
    return F.struct(*group_cols, SLICE).alias(_PIECE)


def with_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<col>_so_far`` and the group total ``<col>_total``."""
    sliced = materialize(assign_range_slices(rows, group_cols, order_by))
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sliced.groupBy(*group_cols, SLICE)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            _piece(group_cols),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            *(
                (F.sum(name).over(group_window.orderBy(SLICE)) - F.col(name)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
        )
    )
    slice_window = (
        Window.partitionBy(_PIECE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in sum_cols
    }
    joined = sliced.select("*", _piece(group_cols)).join(offsets, _PIECE)
    return joined.withColumns(running_totals).drop(_PIECE, SLICE)


def with_lag(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous_<column>``, the value in the group's preceding row by ascending ``order_by``.

    The last row of each slice is copied into the next, so slices can be processed independently.
    """
    sliced = materialize(assign_range_slices(rows, group_cols, order_by))
    boundary_rows = first_row_per_key(
        sliced, [SLICE], [*group_cols, *order_by], last=True
    ).withColumns(
        {SLICE: F.lead(SLICE).over(Window.orderBy(SLICE)), "_borrowed": F.lit(True)}
    )
    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(*order_by)
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(f"previous_{column}", F.lag(column).over(slice_window))
        .filter("_borrowed IS NULL")
        .drop(SLICE, "_borrowed")
    )


def with_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the 1-based row number within each group, ``rank_no``, and its size, ``group_rows``.

    The rows are shuffled once. Each slice is numbered locally, then offset by the group's row
    count in the preceding slices.
    """
    ordered = rows.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    sliced = materialize(
        ordered.withColumns(
            {SLICE: F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sliced.groupBy(*group_cols, SLICE)
        .agg(F.count("*").alias("size"), F.max("_place").alias("last_place"))
        .select(
            _piece(group_cols),
            (
                F.sum("size").over(group_window.orderBy(SLICE)) - F.col("last_place")
            ).alias("_shift"),
            F.sum("size").over(group_window).alias("group_rows"),
        )
    )
    return (
        join_lookup(sliced.select("*", _piece(group_cols)), offsets, _PIECE)
        .withColumn("rank_no", F.expr("_place + _shift"))
        .drop(_PIECE, SLICE, "_place", "_shift")
    )
