"""Test secret scanning against naive reference implementations. All credentials are fake."""

import hashlib
import math
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from earshot.llm.entropy import find_high_entropy_spans, window_entropies
from tests.compare import rows

FAKE_API_KEY = "q7Zr2LxV9bKe4TnW8sHd3YcJ6mPf1GuA"
FAKE_HEX_SECRET = "9c1e47ab03f85d62e7b4a90c38d15f6e"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUPFORTEST000"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
# Each case pairs an input text with the (kind, matched text) of its expected spans.
DETECTION_CASES = [
    ("😀é PassWord' = 'hunter22' é", [("assign", "PassWord' = 'hunter22")]),
    (
        "token=token =longenough, secret: short, \u017fecret=abcdefg, to\u212aen=abcdefg",
        [],
    ),
    (
        f"apikey:{FAKE_HEX_SECRET}",
        [("assign", f"apikey:{FAKE_HEX_SECRET}"), ("hex", FAKE_HEX_SECRET)],
    ),
    (
        f"id {FAKE_AWS_ACCESS_KEY} and {FAKE_AWS_ACCESS_KEY[:-1]}.",
        [("access", FAKE_AWS_ACCESS_KEY)],
    ),
    (f"語 bearer {FAKE_API_KEY}==", [("entropy_base64", FAKE_API_KEY)]),
    (f"sum {FAKE_HEX_SECRET.upper()}", [("entropy_hex", FAKE_HEX_SECRET.upper())]),
    (
        f"{FAKE_API_KEY} {FAKE_API_KEY[::-1]}",
        [("entropy_base64", FAKE_API_KEY), ("entropy_base64", FAKE_API_KEY[::-1])],
    ),
]
NON_SECRETS = [
    "3f2b8c1e-9a47-4d05-b6e3-7c19d0a85f24",
    "83920174655019283746501928374655",
    f"sha256-{FAKE_API_KEY}",
    f"{FAKE_API_KEY}EXAMPLE",
    string.ascii_letters,
    "src/main/python/quick_brown_fox/v2/JumpsOverLazyDogs",
]


def entropy(window) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match.group(group)) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.integers(0, 5), max_size=60), st.integers(1, 12))
def test_sliding_window_entropies_match_brute_force(symbols, window_size):
    expected = [
        entropy(symbols[i : i + window_size])
        for i in range(len(symbols) - window_size + 1)
    ]
    actual = window_entropies(np.array(symbols, np.uint32), window_size)
    assert actual.tolist() == pytest.approx(expected, abs=1e-6)


@settings(deadline=None)
@given(st.lists(st.text("aaabcd", max_size=50), max_size=5), st.integers(1, 9))
def test_spans_are_independent_of_chunk_size(candidates, chunk_size):
    expected = find_high_entropy_spans(candidates, 4, 1.5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("earshot.llm.entropy._WINDOWS_AT_ONCE", chunk_size)
        assert find_high_entropy_spans(candidates, 4, 1.5) == expected


def test_embedded_file_yields_single_span_with_bounded_memory():
    hex_blob = random.Random(0).randbytes(2_000_000).hex()
    tracemalloc.start()
    spans = find_high_entropy_spans([hex_blob], 24, 3.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [span[:3] for span in spans] == [(0, 0, len(hex_blob))]
    assert peak_bytes < 10_000_000


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aaaabcd", min_size=4, max_size=40), max_size=4))
def test_spans_merge_high_entropy_windows_across_short_gaps(candidates):
    expected = []
    for index, candidate in enumerate(candidates):
        mask = ["."] * len(candidate)
        for start in range(len(candidate) - 3):
            if entropy(candidate[start : start + 4]) >= 1.9:
                mask[start : start + 4] = "####"
        matches = re.finditer(r"(^\.{0,3})?#(\.{0,3}#)*(\.{0,3}$)?", "".join(mask))
        expected += [(index, *match.span()) for match in matches]
    assert [
        span[:3] for span in find_high_entropy_spans(candidates, 4, 1.9)
    ] == expected
