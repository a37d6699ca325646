from __future__ import annotations

import random

import numpy as np
import pytest

from eventide.llm import repeats, suffixes


def pairs_of_paths(rng: random.Random, anchor: bytes, length: int):
    """Paths around two anchors, with few letters so that many surroundings agree for a while."""
    paths = []
    for mark in (anchor, anchor[::-1]):
        for _ in range(rng.randint(1, 9)):
            before, after = ("".join(rng.choices("ab", (9, 1), k=length - len(mark))).encode() for _ in "xy")
            cut = rng.randint(0, len(before))
            paths.append((mark, before[cut:] + mark + after))
    return paths


@pytest.mark.parametrize("colliding", [False, True])
def test_shared_windows_match_plain_comparison(monkeypatch, colliding):
    if colliding:  # then only the comparison of bytes tells strings apart
        monkeypatch.setattr(suffixes.Suffixes, "equal", lambda self, a, b, n: True)
    rng, length = random.Random(3), 14
    for _ in range(150):
        paths = pairs_of_paths(rng, b"xyz", length)
        data = np.frombuffer(b"".join(p for _, p in paths), "u1")
        size = np.array([len(p) for _, p in paths])
        anchors = np.array([repeats.Hashes(np.frombuffer(m, "u1")).windows(3)[0] for m, _ in paths])
        found = suffixes.repeated_windows(data, np.cumsum(size) - size, size - length + 1, anchors, length, 3)
        windows = [[p[i:i + length] for i in range(len(p) - length + 1)] for _, p in paths]
        expected = [any(w in other for k, other in enumerate(windows) if k != at) for at, ws in enumerate(windows) for w in ws]
        assert found.tolist() == expected


def test_suffixes_are_sorted():
    data = b"banana bandana"
    found = suffixes.Suffixes(np.frombuffer(data, "u1"))
    places = list(range(len(data)))
    assert found.order(places, [len(data) - p for p in places]) == sorted(places, key=lambda p: data[p:])
    assert found.order(places, places, back=True) == sorted(places, key=lambda p: data[:p][::-1])
