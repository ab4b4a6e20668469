"""Test that skew handling spreads hot keys across partitions without changing results."""

from itertools import accumulate

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from earshot.operators.clicks import click_counts
from earshot.operators.dictionary import build_user_dictionary
from earshot.operators.ordering import (
    numbered,
    add_group_row_number,
    add_running_totals,
)
from earshot.operators.plays import play_counts
from earshot.operators.skew import join_and_reduce, join_skewed, repeat_rows
from earshot.plans.staging.jobs import prepare
from tests.compare import assert_same_rows, rows


@pytest.fixture
def session(spark):
    """Return a session with broadcast joins and partition coalescing off, to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(session, how):
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 50 END"
    )
    facts = session.range(600, numPartitions=4).select(
        key.alias("key"), F.col("id") % 5
    )
    lookup = session.range(60).selectExpr("nullif(id % 40, 1) AS key", "id AS value")
    assert_same_rows(
        join_skewed(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_hot_key_with_duplicate_rows(session, hot_key):
    key = F.expr(f"if(id % 3 = 0, {hot_key}, id % 1000)").alias("key")
    facts = session.range(48_000, numPartitions=32).select(key)
    lookup = session.range(1000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert get_largest_partition_share(facts.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_share(join_skewed(facts, lookup, "key", "left")) < 1 / 6
    )


def test_streaming_join_with_small_lookup_spreads_hot_key_across_partitions(
    session, tmp_path
):
    session.conf.set("spark.sql.shuffle.partitions", "64")
    facts = session.range(6_400).selectExpr("0L AS key", "id")
    lookup = session.range(9).toDF("key")
    facts.write.parquet(str(tmp_path / "in"))
    stream = session.readStream.schema(facts.schema).parquet(str(tmp_path / "in"))
    shares = []
    writer = join_skewed(stream, lookup, "key").writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch, _: shares.append(get_largest_partition_share(batch))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert shares[0] < 0.1


def test_facts_are_pre_aggregated_before_shuffle_join(session):
    facts = session.range(900, numPartitions=4).selectExpr(
        "id % 3 AS key", "id AS value"
    )
    lookup = session.range(6).selectExpr("id % 3 AS key", "id % 2 AS grp")
    reduced = join_and_reduce(facts, lookup, "key", ["grp"], "value")
    assert_same_rows(reduced, facts.join(lookup, "key").groupBy("grp").sum("value"))
    plan = reduced._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.rindex("Aggregate")


def test_staging_samples_plays_only_to_detect_hot_songs(
    session, sample, tmp_path, monkeypatch
):
    sampled_columns = []
    original_sample = DataFrame.sample

    def sample_spy(df, *args, **kwargs):
        sampled_columns.append(df.columns)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "sample", sample_spy)
    assert prepare(session, sample, tmp_path).row_cnt > 0
    assert sampled_columns == [["song_id"]]


def test_expensive_facts_are_computed_once(session):
    calls = session.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: calls.add(1) or value, "long"
    ).asNondeterministic()
    facts = session.range(100).groupBy(counting_udf("id").alias("key")).count()
    assert join_skewed(facts, session.range(100).toDF("key"), "key").count() == 100
    assert calls.value == 100


def test_many_to_many_join_multiplies_counts_without_row_explosion(spark):
    base_df = spark.range(1_000_000)
    plays = base_df.selectExpr(
        "'u' user_key", "'1' played_at", "'s' song_id", "'d' play_date"
    )
    credits = base_df.selectExpr("'s' song_id", "7L artist_id")
    assert rows(play_counts(plays, credits)) == [("u", 7, 10**12)]
    clicks = base_df.selectExpr("1L notification_id", "'u' user_key")
    links = base_df.selectExpr("1L notification_id", "7L artist_id")
    assert rows(click_counts(clicks, links)) == [("u", 7, 10**12)]


def test_repeat_rows_spreads_large_count_across_partitions(session, monkeypatch):
    monkeypatch.setattr("earshot.operators.skew.MAX_COPIES", 100)
    counts = session.createDataFrame(
        [("hot", 20_001), ("cool", 1)], "key string, n bigint"
    )
    repeated = repeat_rows(counts, "n")
    assert_same_rows(repeated.groupBy("key").count(), counts)
    assert get_largest_partition_share(repeated) < 0.2


def test_row_numbers_and_running_totals_continue_across_range_partitions(session):
    df = session.range(500).select(
        F.expr("if(id % 3 = 0, 0, id % 11) AS grp"),
        F.expr("(id * 7919) % 500 AS value"),
    )
    ordered = sorted(rows(df), key=lambda row: -row[1])
    expected = [(*row, i) for i, row in enumerate(ordered)]
    assert_same_rows(numbered(df, [F.desc("value")], "n"), expected)
    groups = [[row for row in ordered if row[0] == group] for group in range(11)]
    expected = [(*row, i) for group in groups for i, row in enumerate(group)]
    assert_same_rows(add_group_row_number(df, "grp", [F.desc("value")], "n"), expected)
    expected = [
        (*row, t) for row, t in zip(ordered, accumulate(row[0] for row in ordered))
    ]
    assert_same_rows(
        add_running_totals(df, [F.desc("value")], {"total": "grp"}), expected
    )


def test_user_dictionary_matches_string_indexer(session):
    plays = session.range(3000).select(
        F.expr("concat('u', (id * id) % 257) AS user_key")
    )
    labels = StringIndexer(inputCol="user_key", outputCol="id").fit(plays).labels
    dictionary = build_user_dictionary(plays=plays).select("user_id", "user_key")
    assert_same_rows(dictionary, enumerate(labels))
