"""Test the targeting and listening analyses on small datasets with hand-computed results."""

from datetime import date

import pytest

from earshot.plans.audiences.jobs import export_audiences
from earshot.plans.evaluation.queries import score_clicked_pairs
from earshot.plans.listening import queries as listening
from earshot.plans.recommendations.queries import explained_recommendations
from earshot.plans.targeting import queries as targeting
from tests import datasets
from tests.compare import assert_same_rows, read_csv_lines, rows

SECONDS_PER_HOUR = 3600


def make_play_rows(
    user: str, song: str, *timestamps: int, day: str = "20240301"
) -> list[tuple]:
    return [(user, str(timestamp), song, day) for timestamp in timestamps]


# Scores for artists 1, 2, 3 and 4: ann has 4, 0, 2, 1; bob has 0, 4, 1, 3; cat has 2, 2, 1.5, 2.
INPUT_TABLES = {
    "model_users": [(0, "ann"), (1, "bob"), (2, "cat")],
    "user_factors": [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.5, 0.5])],
    "artist_factors": [
        (1, [4.0, 0.0]),
        (2, [0.0, 4.0]),
        (3, [2.0, 1.0]),
        (4, [1.0, 3.0]),
    ],
    "song_artist": [("s1", 1), ("s2", 2), ("s3", 3)],
    "notification_artist": [(10, 1), (11, 1), (12, 1), (13, 3), (20, 2)],
    "notification_clicks": [
        (10, "ann", ""),
        (10, "bob", ""),
        (20, "bob", ""),
        (13, "dan", ""),
    ],
    "activity": [
        *make_play_rows(
            "ann",
            "s1",
            8 * SECONDS_PER_HOUR,
            8 * SECONDS_PER_HOUR + 1,
            8 * SECONDS_PER_HOUR + 2,
            20 * SECONDS_PER_HOUR,
        ),
        *make_play_rows("ann", "s2", 5 * SECONDS_PER_HOUR),
        *make_play_rows("bob", "s2", 7 * SECONDS_PER_HOUR),
        *make_play_rows("cat", "s1", 44 * SECONDS_PER_HOUR),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("by-hand"), INPUT_TABLES)


def test_frequency_cap_drops_lowest_scoring_notification(spark, folder):
    # The top 1% of three users rounds up to one user: ann for artists 1 and 3, bob for artist 2.
    capped_rows = [
        *((notification_id, "ann", 1, 4.0) for notification_id in (10, 11, 12)),
        (20, "bob", 2, 4.0),
    ]
    assert_same_rows(
        targeting.notification_send_lists(spark, folder),
        [*capped_rows, (13, "ann", 3, 2.0)],
    )
    assert_same_rows(targeting.capped_send_lists(spark, folder), capped_rows)


def test_best_send_hour_counts_distinct_users_not_plays(spark, folder):
    # Artist 1 has three plays by one user at 08:00 and two users at 20:00.
    # Artist 2 has a tie between 05:00 and 07:00.
    expected = [(10, 20, 2), (11, 20, 2), (12, 20, 2), (20, 5, 1)]
    assert_same_rows(targeting.best_send_hours(spark, folder), expected)


def test_strategies_are_compared_by_pushes_and_clicks(spark, folder):
    # Artist 1 has three notifications, so each user in its audience counts as three pushes.
    expected = [
        ("all_listeners", 8, 2, 2 / 8, 2 / 4),
        ("favourite_artist", 7, 2, 2 / 7, 2 / 4),
        ("top_100_users", 15, 3, 3 / 15, 3 / 4),
        ("best_scoring_artist", 7, 2, 2 / 7, 2 / 4),
    ]
    assert_same_rows(targeting.strategy_comparison(spark, folder), expected)


def test_recommendation_is_explained_by_top_contributing_artist(spark, folder):
    # Ann's four plays of artist 1 contribute 4 * 8 (plays * dot product). Cat only played
    # artist 1, whose factors are orthogonal to those of artist 2.
    expected = [
        ("ann", 3, 2.0, 1, 4),
        ("bob", 4, 3.0, 2, 1),
        ("cat", 2, 2.0, None, None),
    ]
    assert_same_rows(explained_recommendations(spark, folder), expected)


def test_predictions_are_sorted_by_artist_then_user(spark, sample):
    artist_user_pairs = [row[:2] for row in rows(score_clicked_pairs(spark, sample))]
    assert len(set(artist_user_pairs)) > 100 and artist_user_pairs == sorted(
        artist_user_pairs
    )


def test_export_overwrites_previous_output(spark, folder, odd, tmp_path):
    export_audiences(spark, odd, odd, tmp_path)
    export_audiences(spark, folder, folder, tmp_path)
    expected = ["1,ann,1,true", "1,bob,1,true", "2,bob,1,true", "3,dan,1,false"]
    assert sorted(read_csv_lines(tmp_path)) == expected


def test_lapsed_listeners_have_min_plays_and_no_recent_plays_of_artist(spark, tmp_path):
    activity = [
        *make_play_rows("gone", "s1", *range(4)),
        *make_play_rows("gone", "s1", 0, day="20240321"),
        *make_play_rows("gone", "s2", 0, day="20240325"),
        *make_play_rows("back", "s1", *range(9)),
        *make_play_rows("back", "s1", 0, day="20240322"),
        *make_play_rows("rare", "s1", *range(4)),
    ]
    folder = datasets.write(tmp_path, {**INPUT_TABLES, "activity": activity})
    assert rows(listening.lapsed_listeners(spark, folder)) == [
        (1, "gone", 5, date(2024, 3, 21))
    ]


def test_session_ends_only_when_inactivity_exceeds_30_minutes(spark, tmp_path):
    activity = [
        *make_play_rows("ann", "s1", 1799, 3599, 3599),
        *make_play_rows("ann", "s2", 5399),
        *make_play_rows("ann", "uncredited", 7200),
        *make_play_rows("bob", "s1", *range(0, 200_000, 1800)),
    ]
    folder = datasets.write(tmp_path, {**INPUT_TABLES, "activity": activity})
    expected = [
        ("ann", 1799, 5399, 4, 2),
        ("ann", 7200, 7200, 1, 0),
        ("bob", 0, 199_800, 112, 1),
    ]
    assert_same_rows(listening.listening_sessions(spark, folder), expected)
