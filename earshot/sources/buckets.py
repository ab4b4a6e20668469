"""Read and write bucketed Parquet directories, which join on their keys without a shuffle.

Spark only gets bucketing metadata from a catalog, so each function registers a uniquely named
external table and drops it immediately. Dropping it affects neither the files nor the DataFrame.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.sources import files, zones


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to the new directory `path`, with one file per bucket, sorted by `keys`."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer = writer.options(
        path=files.qualify_path(df.sparkSession, path), **zones.small_page_options()
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet")


def read_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching `pattern`, which must all share this bucketing spec."""
    location = (
        files.qualify_path(spark, pattern).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"earshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
