"""Parquet and CSV outputs for downstream systems, with lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from earshot.sources import files

# By default, Spark trims whitespace from keys on write and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted keys may contain newlines, so files are not splittable and must stay small.
_ROWS_PER_FILE = 2_000_000
# Readers strip a byte order mark (BOM) at the start of a file. The writer quotes a first field that
# starts with the comment character, so setting it to the BOM preserves keys that start with one.
_QUOTE_BOM_OPTIONS = {"comment": "\ufeff"}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist, and return the reloaded DataFrame."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_csv(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Overwrite `path` with `df` as headerless CSV and return the reloaded DataFrame.

    The files preserve row order. `schema` selects the columns and is used to read them back.
    """
    schema = schema or df.schema
    writer = df.select(*schema.names).write.options(
        **_CSV_OPTIONS, **_QUOTE_BOM_OPTIONS
    )
    writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE).option(
        _SUCCESS_MARKER_KEY, True
    )
    writer.mode("overwrite").csv(str(path))
    return read_csv(df.sparkSession, path, schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on an incomplete write or a malformed line.

    CSV cannot distinguish an empty string from null, so empty fields are read as empty strings in
    the string columns that `schema` marks as non-nullable.
    """
    if not files.exists(spark, files.join_path(path, "_SUCCESS")):
        raise FileNotFoundError(f"{path} holds no completely written table")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    required_string_columns = [
        f.name for f in schema if isinstance(f.dataType, StringType) and not f.nullable
    ]
    return reader.csv(str(path)).withColumns(
        {c: F.coalesce(c, F.lit("")) for c in required_string_columns}
    )
