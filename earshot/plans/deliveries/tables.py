"""Stored tables that are updated from both deliveries and the live logs."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.model import FactorModel
from earshot.operators.dictionary import (
    next_user_id,
    assign_user_ids,
    count_rows_in_first_log,
)
from earshot.operators.reports import sum_audience_sizes, build_notification_report
from earshot.sources.lookups import find_new_rows
from earshot.sources.models import model_checksum
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sum_exprs)

    return merge


USERS = Table("users", bucket_by=("user_key",))
PLAY_COUNTS = Table("play_counts", make_sum_merger("user_key", "artist_id"))
ARTIST_SIZES = Table("artist_sizes")
REPORT = Table("report")

# Value of the source column for the users a dictionary was initialized with.
SAVED_SOURCE = "saved"
_NEXT_ID_PROPERTY = "next_user_id"


def init_user_dictionary(store: Store, saved_users: DataFrame) -> None:
    """Create `USERS` (user_key, user_id, source) from a model's dictionary if it does not exist."""
    if USERS not in store:
        users = saved_users.select(
            "user_key", "user_id", F.lit(SAVED_SOURCE).alias("source")
        )
        store.commit(
            {USERS: users}, properties={_NEXT_ID_PROPERTY: next_user_id(users)}
        )


def add_users(
    store: Store, properties: Mapping[str, Any] | None = None, **logs: DataFrame
) -> None:
    """Append new users from `logs` to `USERS` with the next ids and the log name as source."""
    log_users = materialize(
        count_rows_in_first_log(list(logs.values())), "seen-users", store.spark
    )
    first_id = store.properties.get(_NEXT_ID_PROPERTY) or next_user_id(
        store.read(USERS)
    )
    new_users = assign_user_ids(
        find_new_rows(store, USERS, log_users), list(logs), first_id
    ).drop("row_cnt")
    if new_user_cnt := new_users.count():
        properties = {**(properties or {}), _NEXT_ID_PROPERTY: first_id + new_user_cnt}
        store.commit(add={USERS: new_users}, properties=properties)


def bind_store_to_model(store: Store, model: FactorModel) -> None:
    """Record the model used for a new store's running totals, and reject any other model later.

    A model is identified by a checksum of its table contents, so it can be moved or saved again.
    """
    checksum = model_checksum(model)
    if "model" not in store.properties:
        store.commit(properties={"model": checksum})
    elif store.properties["model"] != checksum:
        raise ValueError(
            f"{store.path} was begun with another model; give this one a new folder"
        )


def build_report_tables(
    store: Store, size_deltas: DataFrame, notification_artist: DataFrame
) -> dict[Table, DataFrame]:
    """Build the updated `ARTIST_SIZES` and `REPORT` from the audience sizes of uncounted clicks.

    Both tables are as small as the notification list, so they are overwritten in full.
    """
    if ARTIST_SIZES in store:
        size_deltas = sum_audience_sizes(store.read(ARTIST_SIZES), size_deltas)
    sizes = materialize(size_deltas, "artist-sizes")
    return {
        ARTIST_SIZES: sizes,
        REPORT: build_notification_report(sizes, notification_artist),
    }
