"""Transform the play log into plays per artist.

Training counts every duplicate song-artist credit, while listening statistics count it once.
In both cases duplicates are collapsed before the join, so they never fan out a hot song's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.bloom import might_contain, might_intersect
from earshot.operators.codes import build_user_codes
from earshot.operators.sizing import is_broadcastable
from earshot.operators.skew import join_and_reduce, join_skewed
from earshot.sources.scratch import materialize


def drop_incomplete(activity: DataFrame, need_times: bool = True) -> DataFrame:
    """Drop plays with a null user or song, or a null time field if `need_times` is set."""
    time_columns = ("played_at", "play_date") if need_times else ()
    for column in ("user_key", "song_id", *time_columns):
        activity = activity.filter(F.col(column).isNotNull())
    return activity


def filter_valid_credits(song_artist: DataFrame) -> DataFrame:
    """Return the credits with a non-null song and artist, keeping duplicates."""
    return song_artist.filter(
        F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    )


def deduplicate_credits(song_artist: DataFrame) -> DataFrame:
    """Return the distinct valid (song_id, artist_id) pairs."""
    return filter_valid_credits(song_artist).distinct()


def count_credits(song_artist: DataFrame) -> DataFrame:
    """Count the rows of each valid (song_id, artist_id) pair as `credit_cnt`."""
    grouped_credits = filter_valid_credits(song_artist).groupBy("song_id", "artist_id")
    return grouped_credits.agg(F.count("*").alias("credit_cnt"))


def join_plays_to_artists(plays: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Join each play to every artist credited on its song, spreading hot songs across tasks."""
    return join_skewed(plays, filter_valid_credits(song_artist), "song_id", bulky=True)


def count_by_artist(
    plays: DataFrame,
    song_artist: DataFrame,
    repeated_credits: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Count plays as `play_cnt`, grouped by artist and every `plays` column except `song_id`.

    `users` is an optional materialized (user_key, row_cnt) table of all users in `plays`, which
    saves a scan. If it has a `user_id` column, that column is included in the result.
    """
    credits = count_credits(song_artist)
    codes = build_user_codes(
        plays if users is None else users, credits, distinct=users is not None
    )
    counts = join_and_reduce(
        codes.encode(plays).withColumn("play_cnt", F.lit(1)),
        credits,
        key="song_id",
        by=[*(name for name in plays.columns if name != "song_id"), "artist_id"],
        value="play_cnt",
        weight="credit_cnt" if repeated_credits else None,
        owners=codes.owners,
    )
    if codes.keys is None and users is not None and "user_id" in users.columns:
        return counts.join(users.drop("row_cnt"), "user_key")
    return codes.restore(counts)


def play_counts(
    activity: DataFrame,
    song_artist: DataFrame,
    need_times: bool = True,
    users: DataFrame | None = None,
) -> DataFrame:
    """Count the training rows per user-artist pair as (user_key, artist_id, play_cnt).

    A training row is a complete play joined to one credit of its song. All downstream steps start
    from these counts, which have at most one row per user and artist, however skewed the user key
    is. See `count_by_artist` for `users`.
    """
    plays = drop_incomplete(activity, need_times).select("user_key", "song_id")
    return count_by_artist(plays, song_artist, repeated_credits=True, users=users)


def prefilter_plays(
    activity: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Keep plays whose song and user share a join key value, without a shuffle.

    `songs` has song_id and a join key such as artist_id; `users` has user_key and the same join
    key. A few false positives may remain. The filter is skipped if both tables can be broadcast,
    since it would save nothing.
    """
    if is_broadcastable(songs) and is_broadcastable(users):
        return activity
    (join_key,) = set(songs.columns) & set(users.columns)
    join_sides = songs.select("song_id", join_key), users.select("user_key", join_key)
    return activity.filter(might_intersect(*join_sides, join_key))


def get_distinct_listeners(activity: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Return the distinct (user_key, artist_id) pairs that have a training row."""
    return play_counts(activity, song_artist).drop("play_cnt")


def filter_credits_by_artists(song_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Keep only the credits of `artists`, to reduce the input to a later join with plays."""
    return join_skewed(
        song_artist, artists.select("artist_id"), "artist_id", "left_semi"
    )


def prefilter_by_artists(
    activity: DataFrame, song_artist: DataFrame, artists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the plays and credits needed for a join restricted to `artists`.

    If the join needs a shuffle, a Bloom filter on the artists' songs drops most other plays first.
    """
    credits = filter_credits_by_artists(song_artist, artists)
    if is_broadcastable(credits):
        return activity, credits
    credits = materialize(credits, "credits")
    return activity.filter(might_contain(credits.select("song_id"))), credits


def count_listeners(pairs: DataFrame) -> DataFrame:
    """Aggregate distinct user-artist pairs into (artist_id, listener_cnt)."""
    return pairs.groupBy("artist_id").agg(F.count("*").alias("listener_cnt"))
