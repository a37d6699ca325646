from __future__ import annotations

import random

import numpy as np

from eventide.llm import decontaminate


def plain_alignment(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / (2 * len(a))


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, passages = rng.integers(1, 6, 9), rng.integers(1, 6, (4, 20))
        assert decontaminate.align(item, passages).tolist() == [plain_alignment(item, p) for p in passages]


def test_finds_copies_and_edited_copies(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "ka lo mi ter von shu".split() for b in "ra ne ti gom pul dex".split()]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [text(rng.randint(12, 40)) for _ in range(20)]
    edited = items[3].split()
    edited[5:6], edited[9] = ["new", "words"], "other"
    docs = {0: text(3000), 1: f"{text(700)} {items[2].upper()}! {text(300)}", 2: items[7], 3: f"{text(50)} {' '.join(edited)} {text(9)}",
            4: None, 5: "", 6: items[2][:20], 7: f"{items[1]} {text(500)} {items[4]}"}
    frame = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, words[0])], "item_id long, text string")
    found = decontaminate.with_leaks(frame, bench)
    assert {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect()} == \
        {0: set(), 1: {2}, 2: {7}, 3: {3}, 4: set(), 5: set(), 6: set(), 7: {1, 4}}
    clean = decontaminate.drop_leaks(frame, bench)
    assert clean.columns == frame.columns and {r.doc_id for r in clean.collect()} == {0, 4, 5, 6}
    assert decontaminate.drop_leaks(frame, bench.limit(0)).count() == 8
    assert decontaminate.with_leaks(frame.limit(0), bench).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # made-up words and characters
    rng = random.Random(9)
    words = ["".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(3000)]
    signs = [chr(0x4e00 + i) for i in range(0, 9000, 3)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clause = "".join(rng.sample(signs, 30))
    short, common = words[:5], ["on", "the", "way"]
    docs = [f"{text(200)} {' '.join(short)}. {text(50)}", f"{text(99)} {' '.join(short[:4])} {text(9)}",
            f"{''.join(rng.choices(signs, k=300))}{clause[:12]}{signs[0]}{clause[13:]}{''.join(rng.choices(signs, k=80))}",
            "".join(rng.choices(signs, k=500)), *[f"{text(20)} on the way {text(20)}"] * 60]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(short)), (2, clause), (3, " ".join(common)), (4, words[9])], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.with_leaks(frame, bench).collect()}
    assert {k: v for k, v in found.items() if v} == {0: [1], 2: [2]}


def test_search_misses_no_alignment(spark):
    """Edited copies are found wherever a full alignment with every document finds them."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abdeiklmnorstu", k=5)) for _ in range(2000)]
    items = [rng.choices(words, k=rng.randint(15, 40)) for _ in range(12)]
    docs = []
    for item in items * 3:
        copy = [w if rng.random() > 0.12 else rng.choice(words) for w in item]
        docs.append([*rng.choices(words, k=rng.randint(0, 60)), *copy, *rng.choices(words, k=rng.randint(0, 60))])
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, x.item_id): x.score for r in decontaminate.with_leaks(frame, bench).collect() for x in r.leaks}
    scores = {(d, i): plain_alignment(item, doc) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    assert found == {k: v for k, v in scores.items() if v >= decontaminate.MIN_SCORE}
