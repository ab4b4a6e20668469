"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import random

import pytest

from earshot.llm import decontamination, queries
from earshot.llm.decontamination import find_contamination
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

ITEM_TEMPLATE = (
    "{} rides {} to the lake and then {} rides back with {} in the rain today"
)
BENCHMARK_ITEMS = [
    (1, ITEM_TEMPLATE.format("Tom", "12 km", "Tom", "Mary")),
    (2, "what is the sum of all the even primes?"),
    (3, "too short to tell"),
    (4, "1 a 2 b 3 c 4 d 5 e 6 f 7"),
    (5, None),
    (6, ""),
    (7, "What is the capital of Burkina Faso?"),
    (8, "Tom drives 60 km in 2 hours. How fast is Tom?"),
    (9, "Tom has 5 apples and Tom eats 2. How many are left?"),
    (10, "Who wrote the first book about the history of Rome?"),
]
# Each case is (text, whether it has a verbatim match, IDs of the matching items).
CASES = [
    (BENCHMARK_ITEMS[0][1], True, [1]),
    (BENCHMARK_ITEMS[0][1].upper().replace(" ", " ,\n"), True, [1]),
    (ITEM_TEMPLATE.format("Anna Lee", "3.5miles", "Anna Lee", "Élodie"), False, [1]),
    (ITEM_TEMPLATE.format("Bo", "twenty five meters", "Bo", "Bo"), False, [1]),
    ("what is the sum of all the even primes", True, [2]),
    ("so Anna rides 3 km to the lake and then Anna rides back with joy", False, [1]),
    # Non-matches: two names for the same slot, a plain word instead of a unit, a different question.
    ("so Anna rides 3 km to the lake and then Bob rides back with joy", False, []),
    ("Anna rides 3 ponies to the lake and then Anna rides back with Eve", False, []),
    ("what is the sum of all the odd primes", False, []),
    ("too short to tell", False, []),
    ("Herodotus wrote the first book about the history of Persia.", False, []),
    # Short items, items that are mostly template slots, and a name following a capitalised word.
    ("what is the capital of Burkina Faso?", True, [7]),
    ("9 a 8 b 7 c 6 d 5 e 4 f 3", False, [4]),
    ("Anna drives 90 miles in 3 hours. How fast is Anna?", False, [8]),
    ("Problem: Anna has 9 apples and Anna eats 4. How many are left?", False, [9]),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 21], ids=["full filter", "roomy filter"]
)
def test_detects_injected_items_among_edge_case_rows(
    spark, large_scale, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}"
        for text, *_ in CASES
    ]
    input_rows, documents = make_edge_case_rows(texts)
    result_df = find_contamination(
        make_documents_df(spark, input_rows, clashing=True),
        make_benchmark_df(spark, BENCHMARK_ITEMS * 2),
    )
    expected = dict.fromkeys(documents, (False, False, []))
    expected |= {
        i: (bool(item_ids), is_verbatim, item_ids)
        for i, (_, is_verbatim, item_ids) in enumerate(CASES)
    }
    assert_same_rows(
        result_df.selectExpr("doc_id", "contaminated", "n_verbatim > 0", "item_ids"),
        [(doc_id, *values) for doc_id, values in expected.items()],
    )


def test_weak_match_is_reported_but_flagged_only_if_it_spans_the_document(spark):
    docs_df = make_documents_df(
        spark,
        enumerate(
            ["Too short to tell!", "it is too short to tell", BENCHMARK_ITEMS[7][1]]
        ),
    )
    result_df = find_contamination(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [(0, True, 4), (1, False, 4), (2, True, 11)]
    assert_same_rows(result_df.select("doc_id", "contaminated", "strength"), expected)


def test_template_matching_agrees_with_brute_force(spark):
    rng = random.Random(1)
    slot_types = {"Ann": "name", "Bob": "name", "7": "number", "12": "number"}

    def generate_tokens(num_pairs: int) -> list[str]:
        return [
            rng.choice(choices)
            for _ in range(num_pairs)
            for choices in (["x", "y"], ["x", *slot_types])
        ]

    def matches_template(item_window: list[str], text_window: list[str]) -> bool:
        bindings = {}
        return all(
            slot_types.get(a, a) == slot_types.get(b, b)
            and bindings.setdefault(a, b) == b
            for a, b in zip(item_window, text_window)
        )

    def max_match_strength(text: list[str]) -> int:
        strengths = [0]
        for item in items:
            window_size = min(len(item), 7)
            for item_window in (
                item[i : i + window_size] for i in range(len(item) - window_size + 1)
            ):
                for text_window in (
                    text[i : i + window_size]
                    for i in range(len(text) - window_size + 1)
                ):
                    num_literals = sum(token not in slot_types for token in item_window)
                    strengths.append(
                        window_size
                        if item_window == text_window
                        else num_literals * matches_template(item_window, text_window)
                    )
        return max(strengths)

    items = [generate_tokens(n) for n in (2, 3, 5, 5)]
    texts = [generate_tokens(8) for _ in range(300)]
    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (texts, items)
    )
    result_df = find_contamination(
        make_documents_df(spark, doc_rows),
        make_benchmark_df(spark, benchmark_rows),
        7,
        min_strength=4,
    )
    expected = [
        (i, max_match_strength(text) >= 4, max_match_strength(text))
        for i, text in enumerate(texts)
    ]
    assert len({row[2] for row in expected}) >= 4
    assert_same_rows(result_df.select("doc_id", "contaminated", "strength"), expected)


def test_windows_do_not_cross_document_boundaries(spark):
    tokens = BENCHMARK_ITEMS[0][1].split()
    docs_df = make_documents_df(
        spark, [(1, " ".join(tokens[:9])), (2, " ".join(tokens[9:]))]
    ).coalesce(1)
    assert (
        find_contamination(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
        .filter("contaminated")
        .isEmpty()
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[0][1])]),
        make_benchmark_df(spark, []),
    )
    assert rows(result_df) == [(1, False, 0, 0, [], 0)]


def test_query_flags_only_documents_containing_benchmark_items(
    spark, sample, database, sample_texts
):
    items = [text for (text,) in database.sql("SELECT text FROM benchmark").fetchall()]
    expected = [
        (i, any(item in text for item in items)) for i, text in sample_texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.contaminated_documents(spark, sample).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(result_df, expected)
