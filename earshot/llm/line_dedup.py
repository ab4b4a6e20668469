"""Remove duplicate runs of lines from a corpus, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) takes the smallest hash in every window of
lines as a fingerprint, so two equal runs of a window's length are guaranteed to share one.
Positions with the same fingerprint are extended to the left and right, and each is compared with
the first position that has the same extension. Later occurrences are never paired with each other,
so a run shared by a third of all documents costs no more than any other.

A paragraph is often a single line, so fewer lines also form a window if they contain enough words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from earshot.llm.corpus import (
    join_results,
    bind_once,
    deduplicate_by_key,
    store,
    select_texts,
)
from earshot.operators.skew import join_skewed

_PADDING_CHARS = " \t\r"


def dedup_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """Remove runs of `min_lines` lines or `min_words` words that also start earlier in `docs`.

    A run consists of whole lines, and words are separated by spaces and tabs. Earlier means in a
    document with a smaller doc_id, or further up in the same one. Runs are detected on the original
    input and may overlap. Lines are compared after trimming spaces, tabs and carriage returns.
    Blank lines neither count towards nor end a run, and are removed with the run that contains them.

    Adds `n_lines_removed` and `removed_runs`, the zero-based first and last line of each maximal
    removed run. A document that loses every line keeps its row, with an empty text. Null and empty
    texts, and those too short for a run, are returned unchanged. Rows with a null doc_id are
    dropped, and duplicate doc_ids keep the row with the smallest text. A very long text is
    processed in full by a single task.
    """
    docs = deduplicate_by_key(docs)
    docs_with_runs = join_results(
        docs, _find_duplicate_runs(select_texts(docs), min_lines, min_words)
    )
    runs = F.col("removed_runs")
    return docs_with_runs.withColumns(
        {
            "text": _remove_line_runs(F.col("text"), runs),
            "n_lines_removed": F.coalesce(
                F.size(_expand_to_line_numbers(runs)), F.lit(0)
            ),
            "removed_runs": F.coalesce(runs, F.array()),
        }
    )


def drop_duplicate_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Like `dedup_lines`, but add no columns and recompute `n_chars` if it is an int or long.

    Documents left with only whitespace after lines are removed are dropped.
    """
    docs = deduplicate_by_key(docs)
    duplicate_runs = _find_duplicate_runs(select_texts(docs), min_lines, min_words)
    runs = duplicate_runs["removed_runs"]
    text = _remove_line_runs(docs["text"], runs)
    input_columns = {
        name: docs[f"`{name.replace('`', '``')}`"] for name in docs.columns
    }
    updated_columns = {"text": text}
    if "n_chars" in input_columns and docs.schema["n_chars"].dataType in (
        IntegerType(),
        LongType(),
    ):
        updated_columns["n_chars"] = F.when(runs.isNotNull(), F.length(text)).otherwise(
            input_columns["n_chars"]
        )
    docs_with_runs = docs.join(
        duplicate_runs, docs["doc_id"] == duplicate_runs["doc_id"], "left"
    )
    retained_docs = docs_with_runs.filter(runs.isNull() | text.rlike(r"\S"))
    return retained_docs.select(
        *(
            updated_columns.get(name, input_columns[name]).alias(name)
            for name in docs.columns
        )
    )


def _find_duplicate_runs(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return (doc_id, removed_runs) for the documents that have lines to remove."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    line_numbers = F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines"))))
    duplicate_runs = (
        _find_duplicate_windows(
            _compute_fingerprints(texts, min_lines, min_words), min_lines, min_words
        )
        .groupBy("doc_id")
        .agg(line_numbers.alias("lines"))
        .select("doc_id", _collapse_to_runs(F.col("lines")).alias("removed_runs"))
    )
    return store(duplicate_runs, "repeated-lines")


def _meets_min_length(run: Column, window: int, min_words: int) -> Column:
    """Check whether a `run` of at most `window` lines is long enough to be removed."""
    n_words = F.aggregate(run.words, F.lit(0), lambda total, count: total + count)
    return (F.size(run) == window) | (n_words >= min_words)


def _compute_fingerprints(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return (doc_id, fingerprint, left, context): each window's minimum hash and nearby lines.

    `left` is the number of lines in `context` that precede the minimum.
    """

    def trim_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_PADDING_CHARS)).alias("content"),
            line_number.alias("number"),
        )

    def hash_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line.content).alias("hash"),
            line.number.alias("number"),
            F.size(F.split(line.content, "[ \t]+", min_words)).alias("words"),
        )

    def winnow(lines: Column) -> Column:
        def find_min_indices(size: int) -> Column:
            def find_min_index(_: Column, start: Column) -> Column:
                run = F.slice(lines, start + 1, size)
                index = (
                    start
                    + F.array_position(run.hash, F.array_min(run.hash)).cast("int")
                    - 1
                )
                return F.when(_meets_min_length(run, window, min_words), index)

            return F.transform(lines, find_min_index)

        def with_context(index: Column) -> Column:
            left = F.least(index, F.lit(window - 1))
            return F.struct(
                lines[index].hash.alias("fingerprint"),
                left.alias("left"),
                F.slice(lines, index - left + 1, left + window).alias("context"),
            )

        min_indices = F.array_distinct(
            F.concat(*(find_min_indices(size) for size in range(1, window + 1)))
        )
        return F.transform(
            F.filter(min_indices, lambda index: index.isNotNull()), with_context
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), trim_line), lambda line: line.content != ""
    )
    fingerprints = bind_once(F.transform(non_blank_lines, hash_line), winnow)
    return store(texts.select("doc_id", F.inline(fingerprints)), "line-fingerprints")


def _find_duplicate_windows(
    fingerprints: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Return (doc_id, lines) with the line numbers of every window that also starts earlier."""
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    seeds = join_skewed(
        fingerprints,
        store(shared_fingerprints, "shared-lines"),
        "fingerprint",
        "left_semi",
    )
    # Extend each seed left and right into every possible window that contains it.
    first = F.col("first")
    left = F.col("left")
    run = F.col("run")
    max_last = F.least(first + window, F.size("context")) - 1
    candidate_windows = (
        seeds.withColumn("first", F.explode(F.sequence(F.lit(0), left)))
        .withColumn("last", F.explode(F.sequence(left, max_last)))
        .withColumn("run", F.slice("context", first + 1, F.col("last") - first + 1))
    )
    hashes = run.hash
    is_valid_window = _meets_min_length(run, window, min_words) & (
        F.array_min(hashes) == F.col("fingerprint")
    )
    matches = candidate_windows.filter(is_valid_window).select(
        F.xxhash64(hashes).alias("match"),
        F.struct("doc_id", run[0].number.alias("line")).alias("position"),
        F.element_at(run, -1).number.alias("last_line"),
        hashes.alias("hashes"),
    )
    matches = store(matches, "line-matches")
    first_occurrences = (
        matches.groupBy("match")
        .agg(
            F.min(F.struct("position", "hashes")).alias("first"),
            F.count("*").alias("places"),
        )
        .filter(F.col("places") > 1)
    )
    duplicates = join_skewed(
        matches, store(first_occurrences, "first-matches"), "match"
    ).filter(
        (F.col("position") > F.col("first.position"))
        & (F.col("hashes") == F.col("first.hashes"))
    )
    return duplicates.select(
        "position.doc_id", F.sequence("position.line", "last_line").alias("lines")
    )


def _collapse_to_runs(line_numbers: Column) -> Column:
    run_starts = F.array_except(
        line_numbers, F.transform(line_numbers, lambda number: number + 1)
    )
    run_ends = F.array_except(
        line_numbers, F.transform(line_numbers, lambda number: number - 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("first_line"), end.alias("last_line")),
    )


def _expand_to_line_numbers(runs: Column) -> Column:
    return F.flatten(
        F.transform(runs, lambda run: F.sequence(run.first_line, run.last_line))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), _expand_to_line_numbers(runs)
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.when(runs.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_retained_lines)
    )
