"""Bloom filters that drop rows with no join match before a shuffle.

Each filter turns the other side's join keys into a `where` predicate. There are no false negatives,
so the subsequent join still determines the result. Bits are set in a partial aggregation and tested
in generated code.

A filter is sized to its keys, up to `MAX_WORDS`. It is sent to tasks as a scalar subquery, which
works even when broadcast joins are disabled. Beyond its capacity the false positive rate rises, and
a saturated filter is skipped.
"""

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.concurrency import map_concurrently
from earshot.functions.vectors import to_list_array
from earshot.operators.sizing import is_broadcastable

logger = logging.getLogger(__name__)

# Maximum filter size in 64-bit words (16 MB); must be a power of two. This rejects 99% of
# unmatched rows with 8 million keys, and about two thirds with 45 million.
MAX_WORDS = 1 << 21
# A filter is shrunk as long as the fraction of set bits stays within this ratio.
_TARGET_FILL_RATIO = 1 / 8
# Above this fill ratio, a filter rejects too few rows to be worth sending.
_MAX_FILL_RATIO = 0.85
_BITS_PER_KEY = 4


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep `rows` that match `keys` on its columns, without a shuffle. Allows false positives."""
    if is_broadcastable(keys):
        return rows.join(keys, keys.columns, "left_semi").select(*rows.columns)
    return rows.filter(might_contain(keys))


def might_contain(keys: DataFrame) -> Column:
    """Return a non-null predicate for whether a row may match `keys` on the same-named columns.

    All bits of a key are stored in one word, so a lookup costs one hash and one memory access.
    """
    key_hash = _hash_keys(keys, keys.columns)
    bits = (_bit_mask(F.shiftright(key_hash, 32 + 6 * i)) for i in range(_BITS_PER_KEY))
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bits)
    return _lookup_bits(keys, [key_hash], bits).bitwiseAND(bits) == bits


def might_intersect(left: DataFrame, right: DataFrame, via: str) -> Column:
    """Return a predicate for whether a row's keys in `left` and `right` may share a `via` value.

    For example, a play counts only if its user clicked one of the song's artists. Separate song and
    user filters would each pass most plays. Instead, `via` values are hashed into 64 buckets, and
    each side stores one filter per bucket, using one bit of every word. A few word lookups then
    yield all buckets of a key, and a row passes only if its two keys share a bucket.
    """

    def build_bucket_mask(side: DataFrame) -> Column:
        key_hash = _hash_keys(side, [name for name in side.columns if name != via])
        word_hashes = [F.xxhash64(key_hash, F.lit(i)) for i in range(_BITS_PER_KEY)]
        return _lookup_bits(side, word_hashes, _bit_mask(_hash_keys(left, [via])))

    left_mask, right_mask = map_concurrently(
        left.sparkSession, build_bucket_mask, [left, right]
    )
    return left_mask.bitwiseAND(right_mask) != 0


def _hash_keys(df: DataFrame, names: list[str]) -> Column:
    """Hash the columns cast to their types in `df`, since a number's hash depends on its width."""
    return F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in names)
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _lookup_bits(keys: DataFrame, places: list[Column], bits: Column) -> Column:
    """Build a filter from `keys` and return the `bits` set at all of a row's `places`.

    Each hash in `places` indexes its own word array, so no array is sent to a task twice. Arrays
    start at the maximum size, with only non-zero words collected, and are then halved while the
    fill ratio allows. This avoids counting the keys up front.
    """
    num_words = max(MAX_WORDS // len(places), 1)
    indexes = F.array(
        *(word_hash.bitwiseAND(num_words - 1).cast("int") for word_hash in places)
    )
    entries = keys.dropna().select(F.posexplode(indexes), bits.alias("bits"))
    nonzero_words = entries.groupBy("pos", "col").agg(F.bit_or("bits")).toArrow()
    array_idx, word_idx, word_values = (
        column.to_numpy() for column in nonzero_words.columns
    )
    avg_set_bits = np.bitwise_count(word_values.view(np.uint64)).sum() / len(places)
    if avg_set_bits > _MAX_FILL_RATIO * 64 * num_words:
        logger.info("too many keys for a filter of %d words; all rows pass", MAX_WORDS)
        return F.lit(-1).cast("long")
    while num_words > 1 and avg_set_bits <= _TARGET_FILL_RATIO * 32 * num_words:
        num_words //= 2
    arrays = np.zeros((len(places), num_words), np.int64)
    np.bitwise_or.at(arrays, (array_idx, word_idx & (num_words - 1)), word_values)

    def lookup_word(words: np.ndarray, word_hash: Column) -> Column:
        words_df = keys.sparkSession.createDataFrame(
            pa.table({"words": to_list_array(words[None])})
        )
        return F.get(words_df.scalar(), word_hash.bitwiseAND(num_words - 1).cast("int"))

    return reduce(
        lambda acc, word: acc.bitwiseAND(word), map(lookup_word, arrays, places)
    )
