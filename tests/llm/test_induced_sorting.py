"""The induced suffix order against plain sorting, with and without recursion and spilling."""

import random

import numpy as np
import pytest

from corpus_search.llm import induced_sorting


def plain(text):
    order = sorted(range(len(text)), key=lambda i: text[i:])
    shared = [0]
    for a, b in zip(order, order[1:]):
        n = 0
        while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        shared.append(n)
    return order, shared[:len(order)]


@pytest.mark.parametrize("names_in_memory", [0, 10**6])
@pytest.mark.parametrize("queue_bytes", [64, 1 << 20])
def test_order_and_shared_lengths_match_plain_sorting(monkeypatch, names_in_memory, queue_bytes):
    monkeypatch.setattr(induced_sorting, "QUEUE_BYTES", queue_bytes)
    rng = random.Random(2)
    texts = [b"", b"a", b"aaaa", b"ab", b"ba", b"abracadabra", b"mississippi", b"ab" * 50, b"a" * 40 + b"b" + b"a" * 41]
    for letters in (b"ab", b"abc", bytes(range(256))):
        for size in (5, 30, 200, 700):
            text = bytes(rng.choices(letters, k=size))
            texts += [text, text + text[size // 3:] + b"\xff" + text[:size // 2]]
    for text in texts:
        at, shared = induced_sorting.sorted_suffixes(np.frombuffer(text, np.uint8), names_in_memory)
        assert (at.tolist(), shared.tolist()) == plain(text) if text else not len(at)
