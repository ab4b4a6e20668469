"""Shared Spark helpers for corpus operators: id deduplication, materialization and result joins."""

import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.bloom import might_contain
from earshot.sources import files
from earshot.sources.outputs import write_parquet
from earshot.sources.scratch import scratch_path, short_lived

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under two slices, because the row that exceeds the limit is still added to the batch.
_SMALL_BATCH_BYTES = 2_000_000
# Maps (session, config key) to (reference count, original value) for each active override.
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a data folder."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the smallest `value` for each key.

    A key-only pass checks for duplicates first, to avoid shuffling full rows when there are none.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if not non_null_df.groupBy(key).count().filter(F.col("count") > 1).count():
        return non_null_df
    row = F.struct("*")
    min_row = F.min_by(row, F.struct(F.col(value), F.to_json(row)))
    return (
        non_null_df.groupBy(F.col(key).alias("_key"))
        .agg(min_row.alias("_row"))
        .select("_row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) from the output of `deduplicate_by_key`; null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which has at most one row per doc_id, onto `docs`."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_columns).join(results, "doc_id", "left")


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in `rejected`, with their columns unchanged.

    The rejected ids grow with the corpus, so they are never broadcast. A bounded-size Bloom filter
    lets most other documents skip the shuffle; only possible matches go through the anti join.
    """
    ids = store(rejected.select("doc_id"), "rejected")
    is_candidate = might_contain(ids)
    candidates = docs.filter(is_candidate)
    false_positives = candidates.join(
        ids.hint("merge"), candidates["doc_id"] == ids["doc_id"], "left_anti"
    )
    return docs.filter(~is_candidate).union(false_positives)


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` in the shared scratch folder and clean up its shuffle files."""
    return materialize_with_cleanup(df.sparkSession, lambda: df, name)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of `build_df` like `store`, and delete its intermediate outputs."""
    path = scratch_path(spark, name)
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"), short_lived(spark):
        return write_parquet(build_df(), path)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 2 MB for jobs that run within this context.

    The default is up to 64 MB. The executor holds two off-heap copies of each batch and the Python
    worker holds a third, although the operators only process one slice at a time.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(_SMALL_BATCH_BYTES))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it when the last context overriding that key exits."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _conf_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)
