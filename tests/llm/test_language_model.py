from __future__ import annotations

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import attention, bpe, language_model


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def plain_log_probability(model, line: list[int], at: int) -> float:
    """One position, from the window it is scored in."""
    place = len(line[:at])
    inputs = [0, *line[:place]]
    x = model["embed"][inputs]
    q, k, v = x[-1] @ model["query"], x @ model["key"], x @ model["value"]
    weight = np.exp(k @ q / attention.WIDTH ** 0.5)
    logits = (x[-1] + weight @ v / weight.sum()) @ model["out"] + model["bias"]
    return logits[line[at]] - np.log(np.exp(logits).sum())


def test_overlapping_windows_score_each_position_once():
    rng = np.random.default_rng(2)
    model = {n: rng.normal(0, 0.5, s).astype("f4") for n, s in attention.SHAPES.items()}
    lines = [[*rng.integers(1, 50, n).tolist(), 0] for n in (0, 3, 15, 16, 8, 0, 11)]
    sizes = np.array(list(map(len, lines)))
    got = attention.log_probabilities(model, np.concatenate(lines), np.repeat(np.cumsum(sizes) - sizes, sizes))
    assert np.allclose(got, [plain_log_probability(model, line, i) for line in lines for i in range(len(line))], atol=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    model = {n: rng.normal(0, 0.5, s) for n, s in attention.SHAPES.items()}
    inputs, targets = rng.integers(0, 20, (2, 6)), rng.integers(-1, 20, (2, 6))

    def loss(changed):
        terms = [-plain_log_probability(changed | {"embed": changed["embed"]}, [*row[1:i + 1], t], i)
                 for row, want in zip(inputs.tolist(), targets.tolist()) for i, t in enumerate(want) if t >= 0]
        return np.mean(terms)

    inputs[:, 0] = 0  # where a text begins
    found = attention.gradients(model, inputs, targets)
    for name, place in {"embed": (int(inputs[0, 1]), 3), "query": (2, 5), "key": (1, 1), "value": (4, 0), "out": (3, int(targets.max())), "bias": (7,)}.items():
        step = {s: {**model, name: model[name].copy()} for s in (1, -1)}
        for s, m in step.items():
            m[name][place] += s * 1e-4
        assert np.isclose(found[name][place], (loss(step[1]) - loss(step[-1])) / 2e-4, atol=1e-4), name


def test_windows_hold_every_class_once():
    lines = [[*range(1, n), 0] for n in (1, 4, 5, 9, 40)]
    got = language_model.windows(np.concatenate(lines), np.array(list(map(len, lines))), 4).tolist()
    expected = [([0, *line][i:i + 5] + [-1] * 4)[:5] for line in lines for i in range(0, len(line), 4)]
    assert got == expected


def test_learns_from_all_parts_of_long_texts_and_words(spark, ranks):
    pairs = [("one", "two"), ("red", "blue"), ("cat", "dog"), ("sun", "moon"), ("king", "queen"), ("salt", "water")]
    ids = {w: ranks[(" " + w).encode()] for pair in pairs for w in pair}
    stats = np.zeros((max(ranks.values()) + 1, 3), "i8")
    stats[list(ids.values())] = 100
    pieces = language_model.Pieces(stats)
    words = [w for pair in pairs for w in pair * 50]
    made = np.array([ids[w] for w in words], "<u4")

    text = spark.createDataFrame([(" ".join(words), True)], "_text string, _train boolean")
    context = language_model.train_context(text, spark.sparkContext.broadcast(ranks), pieces, 1)
    word = spark.createDataFrame([(1, bytearray(made.tobytes()))], "n long, pieces binary")
    for model, classes in ((context, pieces.classes), (language_model.train_speller(word, pieces), pieces.inside)):
        line = np.append(classes[made], 0)
        found = attention.log_probabilities(model, line, np.zeros(len(line), "i8"))[:-1].reshape(len(pairs), 100)
        assert (np.median(found, axis=1) > np.log(0.8)).all()


def test_classes_of_words_are_looked_up_once_and_by_the_first_subword(ranks):
    encoder, classes = bpe.WordEncoder(ranks), np.arange(max(ranks.values()) + 1)
    kinds, asked = language_model.Kinds(ranks, classes), Counter()
    kinds._first = lambda word, first=kinds._first: asked.update([word]) or first(word)
    words = [b"the", b"it's", "läuft,".encode(), "日本語".encode(), b"...", b"3rd", b"\x1c", "e\u0301te".encode(), *(b"%dx" % i for i in range(150_000))]
    for _ in range(2):
        assert [kinds[w] for w in words[:1000]] == [int.from_bytes(encoder(" " + w.decode())[:4], "little") for w in words[:1000]]
        assert all(map(kinds.__getitem__, words)) and set(asked.values()) == {1}


def test_scores_of_a_small_corpus(spark, ranks):
    rng = random.Random(5)
    halves = [["the", "cow", "eats", "dry", "grass", "near", "Barn"], ["ein", "Hund", "läuft", "über", "den", "Hof", "heute"]]
    texts = [" ".join(rng.choices(halves[i % 2], k=rng.randint(5, 60))) for i in range(400)]
    texts += [None, "", "\n The\tTHE ", "unseenword " * 30, "é" * 5000, "the " * 40_000]
    rows = [(i if i % 50 else None, t, i % 4 > 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    docs = docs.withColumns({"at": F.lit(1), "_text": F.lit("own"), "_train": F.lit(2)})
    got = language_model.with_scores(docs.coalesce(2), F.col("learn"), ranks).collect()
    lines = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for line, row in zip(lines, rows) if row[2] for w in line)
    total, kinds = sum(counts.values()), len(counts)
    base = lambda line: sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in line)
    expected = Counter((r[0], len(line), sum(counts[w] > 0 for w in line), total, round(base(line), 4)) for r, line in zip(rows, lines))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == expected
    assert got[0].asDict().keys() == {"doc_id", "learn", "at", "_text", "_train", *language_model.NEW}
    assert {(r._text, r._train) for r in got} == {("own", 2)}
    held = [r for r in got if not r.learn and r.doc_id and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) and max(r.score for r in got) < 0
    assert language_model.with_scores(docs.limit(0), F.col("learn"), ranks).collect() == []
    assert language_model.with_scores(docs.limit(9), F.lit(False), ranks).where("train_tokens = 0 and n_known = 0").count() == 9
