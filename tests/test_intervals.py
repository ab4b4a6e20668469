"""Compare the count-based bootstrap with a per-user Poisson bootstrap and check its coverage."""

import numpy as np

from earshot.operators.intervals import ctr_intervals
from earshot.plans.campaign import queries
from tests.compare import assert_same_rows, rows, select

PAIRS_SCHEMA = "artist_id bigint, click_cnt bigint, score double"


def make_audience_rows(
    rng: np.random.Generator, num_artists: int, num_users: int
) -> list[tuple]:
    """Generate audiences with a true ratio of 1.25: 1-4 clicks per user, 20% of users unscored."""
    return [
        (artist, int(rng.integers(1, 5)), None if rng.random() < 0.2 else 0.0)
        for artist in range(num_artists)
        for _ in range(num_users)
    ]


def test_bounds_match_per_user_bootstrap_quantiles(spark, sample):
    report = queries.ctr_intervals(spark, sample).collect()
    sizes_sql = "SELECT *, clicked_cnt / predicted_cnt FROM saved_model_sizes WHERE predicted_cnt > 0"
    assert_same_rows([row[:4] for row in report], select(sample, sizes_sql))
    assert [row.ctr_low for row in report] == sorted(
        (row.ctr_low for row in report), reverse=True
    )
    assert all(1 <= row.ctr_low <= row.ctr_high for row in report)
    assert all(row.ctr_high == 1 for row in report if row.ctr == 1)
    user_counts = """SELECT artist_id, list([clicks, scored]) FROM (
        SELECT artist_id, user_key, count(*) AS clicks, count(score) AS scored
        FROM triples LEFT JOIN notified_scores USING (user_key, artist_id) GROUP BY ALL
    ) GROUP BY ALL"""
    user_counts = dict(select(sample, user_counts))
    rng = np.random.default_rng(0)
    num_matching = 0
    for row in report:
        clicked, predicted = np.array(sorted(user_counts[row.cluster_id])).T
        weights = rng.poisson(1, (5_000, len(clicked)))
        weights = weights[weights @ predicted > 0]
        ratios = (weights @ clicked) / (weights @ predicted)
        bounds = np.quantile(ratios, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
        num_matching += (
            bounds[0] <= row.ctr_low <= bounds[1]
            and bounds[2] <= row.ctr_high <= bounds[3]
        )
    assert num_matching >= 0.99 * len(report)


def test_interval_coverage_is_about_95_percent(spark):
    pairs = make_audience_rows(np.random.default_rng(1), 400, 200)
    report = ctr_intervals(spark.createDataFrame(pairs, PAIRS_SCHEMA))
    assert (
        0.91 * 400
        <= report.filter("1.25 BETWEEN ctr_low AND ctr_high").count()
        <= 0.98 * 400
    )


def test_bounds_depend_on_seed_but_not_partitioning(spark):
    pairs = [
        (-artist, *rest)
        for artist, *rest in make_audience_rows(np.random.default_rng(2), 10, 60)
    ]
    df, reversed_df = (
        spark.createDataFrame(data, PAIRS_SCHEMA) for data in (pairs, pairs[::-1])
    )
    expected = rows(ctr_intervals(df.coalesce(1)))
    assert rows(ctr_intervals(reversed_df.repartition(7))) == expected
    assert rows(ctr_intervals(df, seed=-1)) != expected


def test_small_audience_ranks_lower_despite_higher_ctr(spark):
    small = [(1, 1, 0.0), (1, 2, None)]
    large = [(2, 1, 0.0), (2, 1, None)] * 100
    report = ctr_intervals(
        spark.createDataFrame([*small, *large, (3, 1, None)], PAIRS_SCHEMA)
    )
    assert rows(report.select("cluster_id", "ctr")) == [(2, 2.0), (1, 3.0)]
