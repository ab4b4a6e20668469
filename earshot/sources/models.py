"""Save, load, import and export factor models."""

import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.model import FactorModel, ALSSettings
from earshot.operators.ordering import numbered
from earshot.sources import files
from earshot.sources.store import Store, Table

_TABLE_SCHEMAS = {
    Table("model_users"): "user_id bigint, user_key string",
    Table("user_factors"): "user_id bigint, features array<float>",
    Table("artist_factors"): "artist_id bigint, features array<float>",
}
_MLLIB_CLASS = "org.apache.spark.mllib.recommendation.MatrixFactorizationModel"


def check_no_existing_model(spark: SparkSession, path: str) -> None:
    """Raise if a model already exists at `path`, so that a job can fail before training."""
    if _is_saved_model(Store(spark, path)) or _is_table_export(spark, path):
        raise FileExistsError(
            f"{path} already holds a model; ask for overwrite to replace it"
        )


def save_model(model: FactorModel, path: str, overwrite: bool = False) -> FactorModel:
    """Save the user dictionary, both factor tables, rank and settings to a model directory.

    The save is atomic: until it commits, `load_model` sees the previous model, if any. Returns the
    reloaded model, which has no lineage back to the job that produced it.
    """
    spark = model.users.sparkSession
    if not overwrite:
        check_no_existing_model(spark, path)
    Store(spark, path).commit(
        replace=dict(
            zip(_TABLE_SCHEMAS, (model.users, model.user_factors, model.artist_factors))
        ),
        properties={
            "rank": model.rank,
            "settings": model.settings and asdict(model.settings),
        },
    )
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model written by `save_model`, or one stored as three plain Parquet tables."""
    store = Store(spark, path)
    if _is_saved_model(store):
        settings = store.properties["settings"]
        return FactorModel(
            *map(store.read, _TABLE_SCHEMAS), settings and ALSSettings(**settings)
        )
    if _is_table_export(spark, path):
        return FactorModel(
            *(
                spark.read.schema(s).parquet(_export_path(path, t))
                for t, s in _TABLE_SCHEMAS.items()
            )
        )
    raise FileNotFoundError(f"{path} holds no complete model")


def read_mllib_model(spark: SparkSession, path: str, users: DataFrame) -> FactorModel:
    """Read a saved MLlib `MatrixFactorizationModel`, treating its products as artists.

    The format has no user dictionary, so `users` must provide the (user_id, user_key) mapping used
    in training.
    """

    def read_factors(subdir: str, id_column: str) -> DataFrame:
        df = spark.read.parquet(files.join_path(path, "data", subdir))
        return df.select(F.col("id").cast("bigint").alias(id_column), "features")

    return FactorModel(
        users.select("user_id", "user_key"),
        read_factors("user", "user_id"),
        read_factors("product", "artist_id"),
    )


def write_mllib_model(model: FactorModel, path: str, overwrite: bool = False) -> None:
    """Export `model` for MLlib's `MatrixFactorizationModel.load`, with artists as products.

    The format uses 32-bit IDs, so out-of-range IDs are remapped to unused values. An extra ``ids``
    table records (side, export_id, id, user_key) for every vector. The metadata is cleared first
    and written last, so readers cannot load a partial export.
    """
    spark = model.users.sparkSession
    if files.list_names(spark, path) and not overwrite:
        raise FileExistsError(
            f"{path} is not empty; ask for overwrite to replace the export"
        )
    mode = "overwrite" if overwrite else "errorifexists"
    metadata = spark.range(0, 1, numPartitions=1).select(
        F.lit(json.dumps({"class": _MLLIB_CLASS, "version": "1.0", "rank": model.rank}))
    )
    if overwrite:
        metadata.limit(0).write.mode(mode).text(files.join_path(path, "metadata"))
    users = _with_int32_ids(model.user_factors.withColumnRenamed("user_id", "id"))
    artists = _with_int32_ids(model.artist_factors.withColumnRenamed("artist_id", "id"))
    for factors, subdir in ((users, "user"), (artists, "product")):
        vectors = factors.select("export_id", F.col("features").cast("array<double>"))
        vectors.toDF("id", "features").write.mode(mode).parquet(
            files.join_path(path, "data", subdir)
        )
    users_with_keys = users.join(
        model.users.withColumnRenamed("user_id", "id"), "id", "left"
    )
    id_mapping = users_with_keys.selectExpr(
        "'user' AS side", "export_id", "id", "user_key"
    ).union(artists.selectExpr("'artist'", "export_id", "id", "NULL"))
    id_mapping.write.mode(mode).parquet(files.join_path(path, "ids"))
    metadata.write.mode(mode).text(files.join_path(path, "metadata"))


def read_mllib_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a `write_mllib_model` export as (side, id, export_id, user_key, features) rows."""

    def read_vectors(side: str, subdir: str) -> DataFrame:
        df = spark.read.parquet(files.join_path(path, "data", subdir))
        return df.select(
            F.lit(side).alias("side"), F.col("id").alias("export_id"), "features"
        )

    vectors = read_vectors("user", "user").union(read_vectors("artist", "product"))
    joined = vectors.join(
        spark.read.parquet(files.join_path(path, "ids")), ["side", "export_id"]
    )
    return joined.select("side", "id", "export_id", "user_key", "features")


def model_checksum(model: FactorModel) -> str:
    """Compute a checksum of all three model tables, independent of file layout and row order."""
    tables = (model.users, model.user_factors, model.artist_factors)
    hash_dfs = (
        table.select(F.xxhash64(F.lit(i), *table.columns))
        for i, table in enumerate(tables)
    )
    row_hashes = reduce(DataFrame.union, hash_dfs).toDF("hash")
    return "{}:{}".format(*row_hashes.agg(F.count("*"), F.bit_xor("hash")).first())


def validate_model(model: FactorModel) -> None:
    """Raise unless IDs and keys are unique and non-null and vectors have `rank` finite values."""
    is_finite = F.forall("features", lambda x: F.abs(x) < float("inf"))
    is_valid = F.coalesce((F.size("features") == model.rank) & is_finite, F.lit(False))
    violation_dfs = [
        _find_null_or_duplicate_keys(model.users, "user_id", "the dictionary"),
        _find_null_or_duplicate_keys(model.users, "user_key", "the dictionary"),
        _find_null_or_duplicate_keys(model.user_factors, "user_id", "the user factors"),
        _find_null_or_duplicate_keys(
            model.artist_factors, "artist_id", "the artist factors"
        ),
        _label_violations(
            model.user_factors.filter(~is_valid),
            f"a user vector is not of rank {model.rank}",
        ),
        _label_violations(
            model.artist_factors.filter(~is_valid),
            f"an artist vector is not of rank {model.rank}",
        ),
    ]
    violations = reduce(DataFrame.union, violation_dfs).distinct().collect()
    if violations:
        raise ValueError(
            "invalid model: " + "; ".join(sorted(row.fault for row in violations))
        )


def _with_int32_ids(factors: DataFrame) -> DataFrame:
    """Add `export_id`: the original ID if it fits in 32 bits, else one of the lowest unused IDs."""
    int32_id = F.col("id").try_cast("int")
    in_range = factors.withColumn("export_id", int32_id).filter(int32_id.isNotNull())
    total_count, in_range_count = factors.agg(F.count("*"), F.count(int32_id)).first()
    if total_count == in_range_count:
        return in_range
    candidate_ids = factors.sparkSession.range(-(2**31), total_count - 2**31)
    unused_ids = numbered(
        candidate_ids.join(factors, "id", "left_anti"), ["id"], "position"
    )
    out_of_range = numbered(factors.filter(int32_id.isNull()), ["id"], "position")
    remapped = out_of_range.join(
        unused_ids.select("position", int32_id.alias("export_id")), "position"
    )
    return in_range.unionByName(remapped.drop("position"))


def _find_null_or_duplicate_keys(
    df: DataFrame, column: str, table_label: str
) -> DataFrame:
    counts = df.groupBy(column).count()
    invalid_keys = counts.filter((F.col("count") > 1) | F.col(column).isNull())
    return _label_violations(
        invalid_keys, f"{column} is null or repeated in {table_label}"
    )


def _label_violations(df: DataFrame, message: str) -> DataFrame:
    return df.select(F.lit(message).alias("fault"))


def _is_saved_model(store: Store) -> bool:
    return all(table in store for table in _TABLE_SCHEMAS)


def _is_table_export(spark: SparkSession, path: str) -> bool:
    return all(
        files.exists(spark, _export_path(path, table)) for table in _TABLE_SCHEMAS
    )


def _export_path(path: str, table: Table) -> str:
    return files.join_path(path, f"{table.name}.parquet")
