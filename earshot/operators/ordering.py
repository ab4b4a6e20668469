"""Row numbers and running totals without a global window or a window over a hot key.

Rows are range-partitioned, sorted and materialized, which keeps the partitions stable across task
retries. Each partition is then processed independently and offset by the totals of earlier ones.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def numbered(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add column `name` with each row's zero-based position in the total order `order_by`."""
    partitioned = _range_partition_and_sort(df, order_by)
    offset = _compute_partition_offsets(partitioned, {name: F.count("*")})[name]
    return partitioned.withColumn(name, offset + F.col("_row")).drop("_range", "_row")


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column `name` with the zero-based row number per `group_col`, which must not be null."""
    numbered_df = numbered(df, [group_col, *order_by], name)
    group_starts = materialize(
        numbered_df.groupBy(group_col).agg(F.min(name).alias("_start")), "group-starts"
    )
    renumbered_df = join_skewed(numbered_df, group_starts, group_col).withColumn(
        name, F.col(name) - F.col("_start")
    )
    return renumbered_df.select(*df.columns, name)


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals; `totals` maps each output column to the count column to sum."""
    partitioned = _range_partition_and_sort(df, order_by)
    sums = {name: F.sum(column) for name, column in totals.items()}
    offsets = _compute_partition_offsets(partitioned, sums)
    running_window = Window.partitionBy("_range").orderBy("_row")
    with_totals = partitioned.withColumns(
        {name: offsets[name] + sums[name].over(running_window) for name in sums}
    )
    return with_totals.drop("_range", "_row")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a one-based `rank` column.

    For k up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def preview(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a one-based `position` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(position.alias("position"), *df.columns)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "ranges"
    )
    return with_ids.select(
        *df.columns,
        F.shiftright("_id", _ROW_BITS).cast("int").alias("_range"),
        F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1).alias("_row"),
    )


def _compute_partition_offsets(
    partitioned: DataFrame, totals: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each aggregate's sum over all earlier partitions. Collects one row per partition."""
    partition_totals = partitioned.groupBy("_range").agg(
        *(total.alias(n) for n, total in totals.items())
    )
    rows = {row["_range"]: row for row in partition_totals.collect()}
    offset_cols = {}
    for name in totals:
        subtotals = (
            rows[i][name] if i in rows else 0 for i in range(max(rows, default=0))
        )
        offsets = ", ".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
        offset_cols[name] = F.expr(f"array({offsets})[_range]")
    return offset_cols
