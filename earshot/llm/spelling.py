"""Group spelling variants by mapping rare words to much more frequent ones at edit distance 1."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import deduplicate_by_key, store, select_texts
from earshot.llm.neighbourhoods import find_single_edit_pairs
from earshot.operators.skew import join_skewed

# Matches runs of ASCII letters and upper Latin-1 characters (U+00C0 to U+00FF).
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return (word, n): the corpus frequency of each `pattern` match, with A-Z lowercased.

    Null and empty texts contribute no words, and very long texts are not truncated. Rows with a
    null doc_id are dropped, duplicate doc_ids keep the smallest text, and other columns are
    ignored. Empty input returns no rows.
    """
    matches = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias(
        "written"
    )
    raw_counts_df = (
        select_texts(deduplicate_by_key(docs))
        .select(matches)
        .groupBy("written")
        .count()
    )
    normalized_word = F.translate(
        "written", string.ascii_uppercase, string.ascii_lowercase
    )
    return raw_counts_df.groupBy(normalized_word.alias("word")).agg(
        F.sum("count").alias("n")
    )


def group_variants(
    counts: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Group (word, n) rows by spelling, returning (word, form, root, n, n_near, form_n).

    Only words with at least `min_length` code points and `min_count` occurrences are included. Two
    words are neighbours if they differ by one code point insertion, deletion or substitution. A
    word's `form` is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour is at least `dominance` times as frequent; otherwise it is null. `root` is the
    last word in the chain of forms and identifies the group.

    Counts for duplicate words are summed, rows with nulls contribute nothing, and other columns are
    ignored. There is no maximum word length. Empty input returns no rows.
    """
    if min_count < 1 or dominance <= 1:
        raise ValueError("min_count must be at least 1, and dominance above 1")
    totals_df = counts.groupBy("word").agg(F.sum("n").alias("n"))
    words_df = totals_df.filter(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)
    )
    words_df = store(words_df, "words")
    symmetric_pairs = F.array(
        F.struct("word", "near"), F.expr("struct(near AS word, word AS near)")
    )
    pairs_df = (
        find_single_edit_pairs(words_df)
        .select(F.inline(symmetric_pairs))
        .join(words_df.toDF("near", "near_n"), "near")
    )
    top_neighbour = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    neighbours_df = pairs_df.groupBy("word").agg(
        F.count("*").alias("n_near"), top_neighbour.alias("best")
    )
    dominant_neighbour = F.when(
        F.col("best.near_n") >= dominance * F.col("n"), F.col("best")
    )
    forms_df = words_df.join(neighbours_df, "word", "left").select(
        "word",
        dominant_neighbour["near"].alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        dominant_neighbour["near_n"].alias("form_n"),
    )
    forms_df = store(forms_df, "forms")
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return (word, root) for each word with a non-null form, using pointer doubling.

    Counts grow geometrically along a chain of forms, so there are no cycles and the loop converges
    in a few iterations.
    """
    roots_df = forms_df.select("word", F.col("form").alias("root")).dropna()
    while True:
        next_hop_df = join_skewed(
            roots_df, roots_df.toDF("root", "onward"), "root", "left"
        )
        next_hop_df = store(next_hop_df, "roots")
        if next_hop_df.dropna(subset="onward").isEmpty():
            return roots_df
        roots_df = next_hop_df.select(
            "word", F.coalesce("onward", "root").alias("root")
        )
