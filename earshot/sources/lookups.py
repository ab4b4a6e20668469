"""Key lookups in large stored tables, with cost scaling by key count rather than table size.

Small key sets become a predicate that is pushed down to the scan, so only the matching buckets and
pages are read. Larger key sets are joined without shuffling the stored table.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.bloom import prefilter_by_keys
from earshot.operators.sizing import can_hash_join
from earshot.sources.store import Store, Table

# Maximum number of keys to inline in an IN filter.
MAX_LISTED_KEYS = 200
# Parquet skips pages per value for IN lists up to this size; longer lists only use their min/max.
_VALUES_PER_LIST = 10


def stored_rows(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Return the merged rows of a bucketed `table` whose key is in the materialized `keys`.

    `keys` is repartitioned to match the table's buckets, so each bucket is streamed against the
    corresponding partition of keys.
    """
    keys = keys.select(*table.bucket_by)
    rows = store.read_unmerged(table)
    num_buckets = store.bucket_count(table)
    if (key_filter := _build_isin_filter(keys)) is not None:
        rows = rows.filter(key_filter)
    join_hint = "shuffle_hash" if can_hash_join(keys, num_buckets) else "merge"
    partitioned_keys = keys.repartition(num_buckets, *keys.columns).hint(join_hint)
    return table.merge(rows.join(partitioned_keys, keys.columns, "left_semi"))


def find_new_rows(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Anti-join `rows`, which must be materialized and unique by key, with a bucketed `table`."""
    return rows.join(
        stored_rows(store, table, rows), list(table.bucket_by), "left_anti"
    )


def rows_around(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Prefilter the unmerged rows of `table` by `keys`; a later join must drop false positives.

    `keys` must be materialized and have one column: the first sort or bucket column of `table`.
    """
    rows = store.read_unmerged(table, near=keys)
    key_filter = _build_isin_filter(keys)
    return (
        prefilter_by_keys(rows, keys) if key_filter is None else rows.filter(key_filter)
    )


def _build_isin_filter(keys: DataFrame) -> Column | None:
    """Build an IN predicate over each column of `keys`, or return None if there are too many."""
    key_rows = keys.dropna().take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        return None

    def build_column_filter(column: str) -> Column:
        values = sorted({row[column] for row in key_rows})
        chunks = (
            values[i : i + _VALUES_PER_LIST]
            for i in range(0, len(values), _VALUES_PER_LIST)
        )
        return reduce(operator.or_, map(F.col(column).isin, chunks), F.lit(False))

    return reduce(operator.and_, map(build_column_filter, keys.columns))
