"""Test spelling variant grouping against an all-pairs comparison. Misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from earshot.llm import neighbourhoods
from earshot.llm.neighbourhoods import find_single_edit_pairs
from earshot.llm.spelling import count_words, group_variants
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_length = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def brute_force(
    counts: dict[str, int], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def table(spark, counts):
    return spark.createDataFrame(list(counts), "word string, n long").coalesce(2)


@pytest.mark.parametrize(
    "limits",
    [{}, {"WORDS_PER_BLOCK": 10**6}, {"MAX_WAVE_BLOCKS": 90}],
    ids=["usual", "full filters", "several waves"],
)
def test_dense_vocabulary_matches_brute_force(spark, large_scale, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(neighbourhoods, name, limit)
    rng = random.Random(0)
    spellings = ("".join(rng.choices("abé😀", k=rng.randint(0, 6))) for _ in range(900))
    counts = {word: 5 ** rng.randint(0, 6) for word in spellings}
    result_df = group_variants(table(spark, counts.items()), min_length=0, min_count=1)
    assert_same_rows(result_df, brute_force(counts, 0, 1))


def test_handles_variant_chains_ties_long_words_and_edge_case_rows(spark):
    long_word = "".join(words(random.Random(0), 5_000))
    counts = {"letter" + "s" * i: 5 * 5**i for i in range(7)}
    counts |= {
        "colour": 25,
        "colours": 5,
        "coloury": 25,
        "colourz": 6,
        "color": 900,
        "colous": 4,
    }
    counts |= {
        long_word: 50,
        long_word[:999] + long_word[1000:]: 5,
        "x" * 64: 5,
        "x" * 65: 25,
        "x" * 63: 5,
    }
    edge_case_rows = [(None, 9), ("colour", None), ("halves", 3), ("halves", 2)]
    input_df = table(spark, [*counts.items(), *edge_case_rows]).selectExpr(
        "*", "1 AS form", "2 AS key"
    )
    expected = brute_force(counts | {"halves": 5})
    assert ("letter", "letters", "letterssssss", 5, 1, 25) in expected
    assert ("colours", "colour", "colour", 5, 3, 25) in expected
    assert_same_rows(group_variants(input_df), expected)


def test_few_false_positives_are_shuffled(spark, monkeypatch):
    candidate_dfs = []
    original_probe_edits = neighbourhoods.probe_edits

    def spy_probe_edits(keyed_df):
        candidate_dfs.append(original_probe_edits(keyed_df))
        return candidate_dfs[-1]

    monkeypatch.setattr(neighbourhoods, "probe_edits", spy_probe_edits)
    vocabulary = set(words(random.Random(0), 30_000))
    n_pairs = find_single_edit_pairs(
        table(spark, ((word, 1) for word in vocabulary))
    ).count()
    assert 0 < n_pairs <= candidate_dfs[0].count() < n_pairs + 0.1 * len(vocabulary)


def test_count_words_handles_edge_case_rows(spark):
    input_rows, texts = make_edge_case_rows(["Été ÉTÉ été, a×b l'Eau 4x4 naïveŒuf"])
    tokens = (
        token
        for text in texts.values()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    expected = Counter(token.encode().lower().decode() for token in tokens)
    assert_same_rows(
        count_words(make_documents_df(spark, input_rows, clashing=True)),
        expected.items(),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_variants(count_words(make_documents_df(spark, []))).collect() == []
