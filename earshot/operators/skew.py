"""Joins and expansions that stay balanced when one key holds a large share of the rows."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import rebatch
from earshot.operators.sizing import (
    estimate_grouping_partitions,
    input_bytes,
    is_broadcastable,
    can_hash_join,
    needs_shuffle,
    parallelism,
)
from earshot.sources.scratch import materialize

logger = logging.getLogger(__name__)

# A hot key is cut into pieces of about this fraction of one task's fair share.
PIECE_OF_TASK = 1 / 16
# So many keys per task are salted at most; every further one holds under half a task's share.
HOT_KEYS_PER_TASK = 2
# How much of the input is counted to find the hot keys. The key column is read whole.
SAMPLE_BYTES = 16 * 1024 * 1024
# A stream cannot be sampled, so each of its keys is split at least this many ways.
STREAM_SALTS = 8
# The most copies of one row that a task makes in one go.
MAX_COPIES = 100_000
# The rows that a task holds at once to fold their copies.
FOLDED_ROWS = 500_000


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
    reduced: dict[str, Column] | None = None,
    salt_by: Sequence[str] = (),
    bulky: bool = False,
) -> DataFrame:
    """Join `facts`, in which any `key` may be hot, to `lookup`; inner, left or left_semi.

    A lookup within the session's broadcast threshold is joined in place. Otherwise the rows of hot
    keys are dealt out over many tasks, and each of those gets a copy of the key's lookup rows. The
    salt depends only on a row's content and input partition, so a retried task deals the same way.

    Hot keys are taken from `counts`, a table of (`key`, number of rows), if there is one. Else they
    are found in a sample of `like`, the raw table behind `facts`, or of `facts` itself, which is
    written down first if it would be costly to compute twice.

    `reduced` gives aggregates for some columns of `facts`. Shuffled rows that agree in all other
    columns are made one by them just before they meet the lookup, which takes no further shuffle.
    If those other columns are given as `salt_by`, they alone decide the salt, so no group is split.

    `bulky` facts are shuffled in runs of their key, which compresses away, and to so many tasks
    that none has to spill its share.
    """
    if is_broadcastable(lookup):
        return facts.join(lookup, key, how)
    if facts.isStreaming:
        salts = F.lit(get_stream_salt_count(lookup))
    elif counts is not None:
        salts = _salts_per_key(counts.toDF(key, "count").rollup(key).sum("count"), key)
    else:
        if like is None:
            like = facts = (
                materialize(facts, "facts") if needs_shuffle(facts) else facts
            )
        fraction = min(1.0, max(SAMPLE_BYTES / max(input_bytes(like), 1), 0.001))
        salts = _salts_per_key(
            like.select(key).sample(fraction, seed=0).rollup(key).count(), key
        )
    bulky = bulky and not facts.isStreaming
    if bulky:
        facts = facts.sortWithinPartitions(key)
    dealt_by = salt_by or [F.spark_partition_id(), *facts.columns]
    salted = facts.withColumn("_salt", F.pmod(F.hash(*dealt_by), salts))
    tasks = estimate_grouping_partitions(facts, lookup) if reduced or bulky else None
    if tasks:
        salted = salted.repartition(tasks, key, "_salt")
    if reduced:
        groups = salted.groupBy(
            *(name for name in salted.columns if name not in reduced)
        )
        salted = groups.agg(*(total.alias(name) for name, total in reduced.items()))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    if can_hash_join(lookup, tasks):
        copies = copies.hint("shuffle_hash")
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def join_and_reduce(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    by: Sequence[str],
    value: str,
    reducer: Callable[[Column], Column] = F.sum,
    how: str = "inner",
    weight: str | None = None,
    owners: DataFrame | None = None,
) -> DataFrame:
    """(`by`, `value`): `join_skewed`, then the sum, minimum or maximum of `value` per group.

    If the join has to shuffle, `facts` is reduced on both sides of that one shuffle as well, so
    that copies travel and join as few rows. Copies in `lookup` should come counted too, in the
    column `weight`, which multiplies the value.

    `owners` has a row for each value of its first column, which is one of `by`, and that value's
    number of facts as `row_cnt`. Its further columns are added within the shuffle that makes the
    groups, and an owner's groups then lie side by side, where they compress well.
    """
    rows = (
        facts if is_broadcastable(lookup) else pre_aggregate(facts, value, reducer, key)
    )
    weighted = F.col(value) * F.col(weight) if weight else F.col(value)
    total = {value: reducer(F.col(value))}
    joined = join_skewed(rows, lookup, key, how, like=facts, reduced=total)
    groups = joined.groupBy(*by).agg(reducer(weighted).alias(value))
    if owners is None:
        return groups
    owner, *added = (labels := owners.drop("row_cnt")).columns
    parts = (
        groups
        if is_broadcastable(labels)
        else joined.select(*by, weighted.alias(value))
    )
    counts = owners.select(owner, "row_cnt")
    owned = join_skewed(
        parts, labels, owner, "left", counts=counts, reduced=total, salt_by=by
    )
    return owned.sortWithinPartitions(owner, *by).select(*by, value, *added)


def pre_aggregate(
    rows: DataFrame,
    value: str,
    reducer: Callable[[Column], Column] = F.sum,
    key: str | None = None,
) -> DataFrame:
    """The sum, minimum or maximum of `value` over nearby rows that agree in all other columns.

    Nothing is shuffled, so a group may still have a row for every `FOLDED_ROWS` of a task. Among
    those, rows with one `key` come side by side, so that a shuffle by it compresses the key away.
    """
    others = [column for column in rows.columns if column != value]
    name = reducer.__name__
    schema = (
        rows.groupBy(*others)
        .agg(reducer(F.col(value)).alias(value))
        .schema.toNullable()
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, FOLDED_ROWS):
            folded = table.group_by(others, use_threads=False).aggregate(
                [(value, name)]
            )
            if key:
                numbers = folded[key].combine_chunks().dictionary_encode().indices
                folded = folded.take(pc.sort_indices(numbers))
            yield from folded.rename_columns({f"{value}_{name}": value}).to_batches()

    return rows.mapInArrow(fold, schema)


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Undo a count: each row as often as its positive column `times` says, without that column.

    Large counts are cut into pieces that are shuffled before they are expanded.
    """
    columns = [name for name in df.columns if name != times]
    starts = F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1, F.lit(MAX_COPIES))
    pieces = df.withColumn("_start", F.explode(starts))
    dealt = pieces.repartition(parallelism(df.sparkSession), *columns, "_start")
    size = F.least(F.col(times) - F.col("_start"), F.lit(MAX_COPIES)).cast("int")
    return dealt.select(*columns, F.explode(F.array_repeat(F.lit(0), size))).select(
        *columns
    )


def get_stream_salt_count(lookup: DataFrame) -> int:
    """How many ways to split every key of a stream: over all tasks, if each can hold `lookup`."""
    tasks = parallelism(lookup.sparkSession)
    return max(STREAM_SALTS, tasks if can_hash_join(lookup, partitions=1) else 0)


def _salts_per_key(rollup: DataFrame, key: str) -> Column:
    """How many ways to split a row's key: a power of two for hot keys, and one for the others."""
    tasks = parallelism(rollup.sparkSession)
    # The rollup's grand total sorts first.
    counts = rollup.toDF(key, "_rows").orderBy(F.desc("_rows"), F.asc_nulls_first(key))
    top = counts.take(HOT_KEYS_PER_TASK * tasks + 1)
    keys_by_salts = defaultdict(list)
    for value, count in top[1:]:
        pieces = count / top[0][1] * tasks / PIECE_OF_TASK
        if pieces > 1:
            keys_by_salts[2 ** math.ceil(math.log2(pieces))].append(value)
    salts = F.lit(1)
    for ways, values in keys_by_salts.items():
        logger.info("splitting %d hot values of %s %d ways", len(values), key, ways)
        is_hot = F.col(key).isin([value for value in values if value is not None])
        if None in values:
            is_hot |= F.isnull(key)
        salts = F.when(is_hot, ways).otherwise(salts)
    return salts
