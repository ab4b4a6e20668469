"""Size estimates from query plans, used to choose an execution strategy without running a job."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

# Below this input size per task, scheduling overhead outweighs the gain in parallelism.
MIN_TASK_BYTES = 256 * 1024
# Maximum compressed input whose hash table fits in one task's memory.
MAX_HASHED_BYTES = 8 * 1024 * 1024
# Maximum compressed input that one task can aggregate, even if every row is a distinct group.
MAX_GROUPED_BYTES = 8 * 1024 * 1024
# An estimate at or above this value means that Spark does not know the size.
_UNKNOWN_BYTES = 2**62


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def can_hash_join(df: DataFrame, partitions: int | None = None) -> bool:
    """Return whether each shuffle partition of `df` fits in memory, so a join can skip sorting."""
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan())
        <= partitions * MAX_HASHED_BYTES
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of `df`, or a very large value if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_estimate_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def parallelism(spark: SparkSession) -> int:
    """Return the session's target number of tasks for a large shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def count_scan_tasks(table: DataFrame) -> int:
    """Return the number of tasks used to scan a materialized table."""
    return table._jdf.queryExecution().toRdd().getNumPartitions()


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether recomputing `df` would repeat a join, an aggregation or a window."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return bool(re.search(r"^[ :+-]*(Join|Aggregate|Window)\b", plan, re.MULTILINE))


def repartition_for_compute(
    df: DataFrame, *keys: str, beside: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys` for work that costs far more per row than Spark's file splits assume.

    A table later joined on those keys inherits this partitioning, so pass it as `beside` to
    include its size in the estimate.
    """
    total_bytes = input_bytes(df) + (0 if beside is None else input_bytes(beside))
    num_tasks = min(
        parallelism(df.sparkSession), math.ceil(total_bytes / MIN_TASK_BYTES)
    )
    return df.repartition(max(num_tasks, 1), *keys)


def estimate_grouping_partitions(*tables: DataFrame) -> int:
    """Estimate the number of partitions needed to aggregate `tables` in memory."""
    total_bytes = sum(map(input_bytes, tables))
    target_tasks = parallelism(tables[0].sparkSession)
    if total_bytes >= _UNKNOWN_BYTES:
        return target_tasks
    return max(
        min(target_tasks, math.ceil(total_bytes / MIN_TASK_BYTES)),
        total_bytes // MAX_GROUPED_BYTES + 1,
    )


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
