"""Bloom filters have no false negatives and drop most unmatched rows before the shuffle."""

import pytest

from earshot.operators import bloom
from earshot.operators.bloom import might_contain, might_intersect, prefilter_by_keys
from earshot.operators.plays import prefilter_by_artists, play_counts
from earshot.sources.inputs import Inputs
from tests.compare import assert_same_rows, select
from tests.metrics import QueryRun


def test_no_false_negatives_and_low_false_positive_rate(spark):
    keys_df = spark.range(0, 200_000, 10).selectExpr(
        "id", "concat('k', id % 7) AS name"
    )
    df = spark.range(200_000).selectExpr("int(id) AS id", "concat('k', id % 7) AS name")
    filtered_df = df.filter(might_contain(keys_df))
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.filter("id % 10 > 0").count() < 0.01 * 180_000


def test_null_keys_and_empty_filter_match_nothing(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    keys_df = df.filter("key IS NULL OR key = 'a'")
    assert_same_rows(df.filter(might_contain(keys_df)), [("a",)])
    assert_same_rows(df.filter(~might_contain(keys_df)), [("b",), (None,)])
    assert df.filter(might_contain(keys_df.limit(0))).isEmpty()


@pytest.mark.parametrize("words, most_passing", [(64, 0.5), (1, 1)])
def test_size_capped_filter_only_adds_false_positives(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    filtered_df = spark.range(10_000).filter(might_contain(spark.range(0, 10_000, 10)))
    assert filtered_df.filter("id % 10 = 0").count() == 1_000
    assert 1_100 < filtered_df.count() <= most_passing * 10_000


def test_might_intersect_filters_on_shared_artist(spark):
    # Every song and every user has a match, so filtering on either key alone would drop nothing.
    songs = spark.range(500).selectExpr("id AS song", "id % 100 AS artist")
    users = spark.range(400).selectExpr(
        "id div 2 AS user", "int(id * 7 % 100) AS artist"
    )
    plays = spark.range(100_000).selectExpr("id % 500 AS song", "id div 500 AS user")
    filtered = set(plays.filter(might_intersect(songs, users, "artist")).collect())
    matching = set(songs.join(users, "artist").drop("artist").collect())
    assert matching <= filtered and len(filtered) < 0.08 * 100_000


def test_prefilter_avoids_shuffle_and_python_udfs(spark, large_scale):
    run = QueryRun(prefilter_by_keys(spark.range(1_000), spark.range(5)))
    assert set(run.rows) >= {(i,) for i in range(5)} and len(run.rows) < 20
    assert not [step for step in run.steps() if "Exchange" in step or "Python" in step]
    assert any(step.startswith("WholeStageCodegen") for step in run.steps())


def test_prefilter_drops_most_unnotified_artist_plays_before_shuffle(
    spark, sample, large_scale
):
    inputs = Inputs(spark, sample)
    filtered = prefilter_by_artists(
        inputs.activity, inputs.song_artist, inputs.notification_artist
    )
    run = QueryRun(play_counts(*filtered))
    count_sql = "SELECT count(DISTINCT (user_key, song_id)) FROM"
    ((total,),) = select(sample, f"{count_sql} complete_plays")
    ((matching,),) = select(
        sample, f"{count_sql} training_rows NATURAL JOIN notified_artists"
    )
    assert (
        0
        <= run.rows_shuffled("activity.parquet") - matching
        < 0.02 * (total - matching)
    )
