from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import passages, repeats, substrings


def plain_bytes(docs: list[bytes], length: int) -> list[bytes]:
    count = Counter(d[i:i + length] for d in docs for i in range(len(d) - length + 1))
    out = []
    for d in docs:
        gone = {j for i in range(len(d) - length + 1) if count[d[i:i + length]] > 1 for j in range(i, i + length)}
        out.append(bytes(b for j, b in enumerate(d) if j not in gone))
    return out


def plain_words(docs: list[str], length: int) -> list[str]:
    seen, out = set(), []
    for text in docs:
        words, gone = text.encode().split(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            gone |= set(range(i, i + length)) if window in seen else set()
            seen.add(window)
        out.append(b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))
    shared, license_line = text(150), text(45)
    out = [f"{text(rng.randint(0, 60))} {license_line}\n{text(rng.randint(0, 60))}" for _ in range(25)]
    out += [shared, shared, f"{text(10)} {shared[:400]} {text(30)}", f"{shared[100:500]}x {shared[300:]}"]
    for _ in range(10):  # edited copies
        words = shared.split()
        for at in rng.sample(range(len(words)), 4):
            words[at] = text(1)
        out.append(" ".join(words))
    out += ["", "la " * 300, "la la " * 90 + "x", "ab" * 500, "short", text(40) + "\t\n" + text(20), " " + shared.replace(" ", "  ") + " "]
    rng.shuffle(out)
    return out


def test_repeated_strings_match_plain_counting(spark, texts):
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = sorted(substrings.remove_repeated(docs).collect())
    assert [bytes(r.kept) for r in rows] == plain_bytes([t.encode() for t in texts], 200)
    assert all(len(r.kept) + r.n_removed == len(t.encode()) for r, t in zip(rows, texts))


def test_repeated_passages_match_plain_scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = sorted(passages.remove_repeated(docs).collect())
    assert [r.kept for r in rows] == plain_words(texts, 20)
    assert [r.n_words for r in rows] == [len(t.encode().split()) for t in texts]


@pytest.mark.parametrize("later_only", [False, True])
def test_anchors_with_many_paths(spark, texts, later_only):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = []
    for most in (1, 3, 10_000):
        runs = repeats.repeated(docs, substrings.byte_items, 200, 48, later_only, most).collect()
        places.append({(r.doc_id, r.start + i) for r in runs for i in range(r.n)})
    assert places[0] == places[1] == places[2] != set()


def test_equal_hashes_are_verified(monkeypatch):
    items = np.frombuffer(b"abcdXabcdYabce", "u1")
    monkeypatch.setattr(repeats.Hashes, "runs", lambda self, start, end: np.zeros(len(start), "u8"))
    assert repeats.repeated_starts(items, np.array([0, 5, 10]), 4, False).tolist() == [True, True, False]
    assert repeats.repeated_starts(items, np.array([0, 5, 10]), 4, True).tolist() == [False, True, False]


def test_odd_rows(spark, texts):
    long = " ".join(map(str, range(300)))
    rows = [(1, None), (2, long), (2, long), (None, long), (None, ""), (3, "new " + long)]
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, start int, _runs int")
    cut = substrings.remove_repeated(docs)
    assert cut.columns == ["doc_id", "start", "_runs", "kept", "n_removed", "n_spans"]
    assert sorted(bytes(r.kept) for r in cut.collect()) == [b""] * 5 + [b"new "]
    left = passages.remove_repeated(docs).collect()
    assert len(left) == 6 and [r.kept for r in left if r.doc_id == 3] == ["new"]
    assert substrings.remove_repeated(docs.limit(0)).count() == passages.remove_repeated(docs.limit(0)).count() == 0


def test_a_text_longer_than_a_chunk():
    data = np.random.default_rng(1).integers(0, 255, 3 * repeats.CHUNK // 2, dtype="u1").tobytes()
    start, n, _, _ = repeats.paths(substrings.byte_items(data), 200, 48)
    assert n.sum() == len(data) - 199 and (start[1:] == start[:-1] + n[:-1]).all()
