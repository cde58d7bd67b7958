"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from orderlens.llm.suffixes import common_prefixes, suffix_array


def texts():
    rng = np.random.default_rng(5)
    yield b""
    yield b"a"
    yield b"aaaaaaaaaaaaaaaaaaaaaaa"
    yield b"mississippi"
    yield b"banana\x00banana\xffbanana"
    yield "tête-à-tête ".encode() * 30
    for letters in (2, 4, 255):
        yield rng.integers(0, letters, 700, dtype=np.uint8).tobytes()
    part = rng.integers(97, 101, 150, dtype=np.uint8).tobytes()
    yield part + b"x" + part + b"y" + part[20:]


@pytest.mark.parametrize("text", texts())
@pytest.mark.parametrize("depth", [5, 100])
def test_order_and_prefixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert sorted(order) == list(range(len(text)))
    keys = [text[i : i + depth] for i in order]
    assert keys == sorted(keys)
    shared = common_prefixes(data, order, depth)
    for a, b in zip(order, order[1:]):
        n = 0
        while n < depth and max(a, b) + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        assert shared[b] == n
