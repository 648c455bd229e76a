import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxcadence.llm.suffix_array import permuted_lcp_array, suffix_array


def fibonacci_word(length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current


def assert_equals_brute_force(text: bytes) -> None:
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == expected
    suffixes = [text[start:] for start in expected]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == expected_lcp


@settings(max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes))
def test_short_texts_match_brute_force(text):
    assert_equals_brute_force(text)


@pytest.mark.parametrize(
    "text",
    [
        bytes(700),
        b"\xff" * 700,
        b"abc" * 400,
        bytes(range(255, -1, -1)) * 3,
        fibonacci_word(1500),
        random.Random(0).randbytes(1000) * 2,
        bytes(random.Random(1).choices(b"ab", k=6000)),
        bytes(random.Random(2).choices(range(40), k=6000)),
    ],
    ids=[
        "zeros",
        "run",
        "periodic",
        "falling",
        "fibonacci",
        "copy",
        "binary",
        "letters",
    ],
)
def test_repetitive_and_long_texts_match_brute_force(text):
    assert_equals_brute_force(text)
