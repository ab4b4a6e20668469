"""Assertions on physical query plans that must hold regardless of data size."""

import re

import pytest

from earshot.operators.dictionary import build_user_dictionary
from earshot.operators.plays import play_counts
from earshot.operators.sizing import parallelism
from earshot.operators.top_k import top_artists
from earshot.registry import all_queries
from earshot.sources.inputs import Inputs

QUERIES = all_queries()
ALL_PAIRS_QUERIES = [
    "top_users_for_artists",
    "top_artists_for_users",
    "unheard_artist_recommendations",
    "similar_artists",
    "targeted_ctr",
    "click_auc_by_artist",
    "audience_overlap",
]
RELATIONAL_QUERIES = [
    "score_clicked_pairs",
    "cold_start_report",
    "listener_ctr",
    "favourite_artists",
    "daily_artist_listening",
    "plays_around_clicks",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_PAIRS_QUERIES + RELATIONAL_QUERIES)
def test_no_cross_join_or_single_partition_stage(spark, odd, large_scale, name):
    plan_text = plan(QUERIES[name](spark, odd))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Broadcast|BatchEvalPython", plan_text
    )


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_relational_queries_use_no_python_udfs(spark, odd, name):
    assert not re.search("Python|Arrow|Pandas", plan(QUERIES[name](spark, odd)))


def test_top_artists_for_users_uses_one_shuffle(spark, sample):
    assert plan(QUERIES["top_artists_for_users"](spark, sample)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["top_users_for_artists", "favourite_artists"])
def test_top_k_applies_group_limit_before_shuffle(spark, odd, large_scale, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(QUERIES[name](spark, odd)))


def test_play_counts_pushes_down_filters_and_aggregates_before_shuffle(spark, sample):
    inputs = Inputs(spark, sample)
    plan_text = plan(play_counts(inputs.activity, inputs.song_artist, need_times=False))
    assert "ReadSchema: struct<user_key:string,song_id:string>" in plan_text
    assert "PushedFilters: [IsNotNull(user_key), IsNotNull(song_id)]" in plan_text
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#", plan_text
    )
    assert shuffle_keys == [("user_key", "artist_id"), ("song_id", "artist_id")]
    assert (
        plan_text.count("Exchange hashpartitioning") == 2 and "partial_sum" in plan_text
    )


def test_small_exclusion_table_does_not_reduce_parallelism(spark):
    features = "array(float(id % 7)) AS features"
    users = spark.range(1_000_000).selectExpr("id AS user_id", features)
    artists = spark.range(3).selectExpr("id AS artist_id", features)
    exclude = spark.range(40_000).selectExpr("id AS user_id", "0L AS artist_id")
    plan_text = plan(top_artists(users, artists, exclude=exclude))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(user_id#\w+, (\d+)\)", plan_text
    )
    assert partition_counts == [str(parallelism(spark))] * 2


def test_user_dictionary_uses_no_window_function(spark, sample):
    assert "Window" not in plan(
        build_user_dictionary(plays=Inputs(spark, sample).activity)
    )
