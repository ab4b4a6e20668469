"""Retention job that removes expired plays from the nightly store and updates its counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans.deliveries import history
from earshot.plans.deliveries.history import CREDITS, PLAYS, RESTATED_COUNTS
from earshot.sources import files
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import frees_scratch, materialize
from earshot.sources.store import Store, Table

# (user_key, artist_id, retired_cnt) from the most recent run that removed any plays.
RETIRED_COUNTS = Table("retired_play_counts")


@frees_scratch
def retire_old_plays(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_day: str,
    retention_days: int = 21,
) -> DataFrame:
    """Remove plays dated more than `retention_days` before `run_day` (yyyy-mm-dd).

    Operates on the store that apply-delivery maintains under `output_folder`; a new store is
    initialized from `input_folder`. Plays without a valid date are retained. Only expired days are
    read and no plays are rewritten: a single commit drops those days and decrements all counts,
    after which unused-folders lists their files. The job is idempotent. Returns the remaining
    (user_key, artist_id, play_cnt, retired_cnt), where retired_cnt covers this run only.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    cutoff_date = date.fromisoformat(run_day) - timedelta(retention_days)
    first_retained_day = cutoff_date.isoformat().replace("-", "")
    store = Store(spark, files.join_path(output_folder, history.STORE_FOLDER))
    if missing_tables := history.build_initial_tables(
        store, Inputs(spark, input_folder)
    ):
        store.commit(missing_tables)
    expired_plays = store.read(PLAYS).filter(F.col("play_day") < first_retained_day)
    if expired_plays.isEmpty():
        return store.read(RESTATED_COUNTS).withColumn(
            "retired_cnt", F.lit(0).cast("bigint")
        )
    deltas = history.compute_count_deltas(expired_plays, store.read(CREDITS), sign=-1)
    play_deltas = deltas[RESTATED_COUNTS] = materialize(
        deltas[RESTATED_COUNTS], "retired-counts"
    )
    retired_counts = play_deltas.selectExpr(
        "user_key", "artist_id", "-play_cnt AS retired_cnt"
    )
    store.commit(
        {RETIRED_COUNTS: retired_counts},
        add=deltas,
        keep_from={PLAYS: first_retained_day},
    )
    remaining = store.read(RESTATED_COUNTS)
    return remaining.join(
        store.read(RETIRED_COUNTS), ["user_key", "artist_id"], "left"
    ).fillna(0)
