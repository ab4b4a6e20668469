"""Dictionary-encode user keys as dense integer ids.

As with Spark's `StringIndexer`, the most frequent user gets the lowest id and ties are broken by
UTF-8 byte order. The dictionary is a DataFrame, so it never has to fit in one machine's memory.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.codes import UserCodes
from earshot.operators.ordering import numbered
from earshot.operators.skew import join_skewed


def build_user_dictionary(
    existing: DataFrame | None = None, **logs: DataFrame
) -> DataFrame:
    """Return (user_key, user_id, source, row_cnt) for the users in the named logs.

    Ids are ordered by the first log a user appears in, then by descending raw row count in that
    log. Given an `existing` dictionary, only new users are returned, with ids continuing after its
    maximum.
    """
    counts = count_rows_in_first_log(list(logs.values()))
    if existing is None:
        return assign_user_ids(counts, list(logs))
    return assign_user_ids(
        counts.join(existing, "user_key", "left_anti"),
        list(logs),
        next_user_id(existing),
    )


def assign_user_ids(
    counts: DataFrame, sources: list[str], first_id: int = 0
) -> DataFrame:
    """Build dictionary rows with ids starting at `first_id`.

    `counts` is the output of `count_rows_in_first_log` for the logs named in `sources`.
    """
    users = numbered(counts, ["log", F.desc("row_cnt"), "user_key"], "position")
    return users.select(
        "user_key",
        (F.col("position") + first_id).alias("user_id"),
        F.get(F.lit(sources), F.col("log")).alias("source"),
        "row_cnt",
    )


def next_user_id(dictionary: DataFrame) -> int:
    """Return the dictionary's maximum id plus one, or 0 if it is empty."""
    max_id = dictionary.agg(F.max("user_id")).first()[0]
    return 0 if max_id is None else max_id + 1


def extend_dictionary(existing: DataFrame, log: DataFrame) -> DataFrame:
    """Append the new users in `log` to `existing`, returning (user_id, user_key)."""
    new_users = build_user_dictionary(existing, log=log)
    return existing.select("user_id", "user_key").union(
        new_users.select("user_id", "user_key")
    )


def encode_users(
    df: DataFrame,
    dictionary: DataFrame,
    log: DataFrame | None = None,
    codes: UserCodes = UserCodes(),
) -> DataFrame:
    """Add `user_id` with a skew-aware inner join to the dictionary on `user_key`.

    `log` is the optional raw table `df` was derived from, where hot keys are cheaper to detect.
    Without it, a dictionary built from that table identifies hot keys by its `row_cnt`.
    If `df` and `log` are encoded with `codes`, the same join restores the original user keys.
    """
    use_row_counts = log is None and "row_cnt" in dictionary.columns
    counts = (
        codes.encode(dictionary.select("user_key", "row_cnt"))
        if use_row_counts
        else None
    )
    id_lookup = dictionary.select("user_key", "user_id")
    if codes.keys is not None:
        id_lookup = codes.encode(id_lookup.withColumn("_key", F.col("user_key")))
    return codes.restore(
        join_skewed(df, id_lookup, "user_key", like=log, counts=counts, bulky=True)
    )


def count_rows_in_first_log(logs: list[DataFrame]) -> DataFrame:
    """Return (user_key, log, row_cnt): the index of each user's first log and their rows in it."""
    tagged_logs = [
        log.select("user_key", F.lit(i).alias("log")) for i, log in enumerate(logs)
    ]
    valid_rows = reduce(DataFrame.union, tagged_logs).filter(
        F.col("user_key").isNotNull()
    )
    counts_per_log = F.array(*(F.count_if(F.col("log") == i) for i in range(len(logs))))
    first_log = F.min("log")
    return valid_rows.groupBy("user_key").agg(
        first_log.alias("log"), counts_per_log[first_log].alias("row_cnt")
    )
