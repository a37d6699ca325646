from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from eventide.llm import fingerprints


def plain_pieces(text: str) -> list[str]:
    pieces = []
    for line in re.split(r"[\n-\r]", text):
        words = list(re.finditer(r"[^ \t]+", line))
        pieces += [line[a.start():b.end()] for a, b in zip(words, words[1:])] or [w[0] for w in words]
    return pieces


def plain_sum(text: str) -> list[int]:
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in plain_pieces(text)]
    counter = lambda bit: sum(h >> bit & 1 for h in hashes)
    return [len(hashes), *(sum(counter(b + at) << at for at in (0, 30)) for b in range(30))]


def test_sum_of_hashed_paragraphs(spark):
    texts = {1: "one two three\nfour five", 2: "four five\none two three", 3: "four five", 4: "one two three", 5: "", 6: None, 7: " \n\t",
             8: "é\x1cé " * 40_000}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in fingerprints.fingerprints(docs, ["doc_id"], ["text"]).collect()}
    assert got == {k: plain_sum(t or "") for k, t in texts.items()}
    assert got[1] == got[2] != got[3]
    parts = docs.where("doc_id in (3, 4)").withColumn("doc_id", F.lit(0))
    assert fingerprints.fingerprints(parts, ["doc_id"], ["text"]).first().text == got[1]
    a, b, c = (F.array(*map(F.lit, got[k])) for k in (1, 3, 4))
    assert spark.range(1).select((fingerprints.add(b, c) == a) & (fingerprints.subtract(a, b) == c)).first()[0]


def test_likeness_follows_shared_text(spark):
    rng = random.Random(3)
    lines = [" ".join(str(rng.random()) for _ in range(10)) for _ in range(200)]
    rows = [(n, "\n".join(lines[:100]), "\n".join(lines[n:100 + n])) for n in (0, 25, 50, 75, 100)]
    both = fingerprints.fingerprints(spark.createDataFrame(rows, "n long, a string, b string"), ["n"], ["a", "b"])
    for r in both.select("n", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        assert abs(r.near - (1 - r.n / 100)) < 0.3 and (r.n or r.near == 1.0)


def test_likeness_outlasts_an_inserted_word(spark):
    line = " ".join(str(n * n) for n in range(1000))
    both = fingerprints.fingerprints(spark.createDataFrame([(1, line, f"new {line}")], "n long, a string, b string"), ["n"], ["a", "b"])
    assert both.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] > 0.95


def test_likeness_of_texts_of_millions_of_pieces(spark):
    lines = "concat(repeat('a b\n', 1500000), repeat('c d\n', {}))"
    docs = spark.range(1).selectExpr("id", lines.format(0) + " AS a", lines.format(1500000) + " AS b")
    both = fingerprints.fingerprints(docs, ["id"], ["a", "b"])
    ones = [[2 * (xxhash.xxh64_intdigest(p, 42) >> bit & 1) - 1 for bit in range(60)] for p in (b"a b", b"c d")]
    total = [x + y for x, y in zip(*ones)]
    cosine = sum(x * y for x, y in zip(ones[0], total)) / (60 * sum(y * y for y in total)) ** 0.5
    assert abs(both.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] - cosine) < 1e-9


def test_edits_of_all_documents(spark):
    rng = random.Random(9)
    texts = {i: "".join(rng.choices("ab \né😀", k=rng.randint(0, 90))) for i in rng.sample(range(5000), 300)}
    texts |= {10**12: "far away", -7: "below", -5000: None}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, next int")
    order = sorted(texts, reverse=True)
    got = fingerprints.edit_report(docs.repartition(5)).collect()
    assert Counter(r.doc_id for r in got) == Counter(order)
    edited = {}
    for key, after in zip(order, order[1:] + order[:1]):
        text, third = texts[key] or "", len(texts[key] or "") // 3
        edited[key] = text[:len(text) - third] + (texts[after] or "")[:third]
    for r in got:
        assert r.n_chars == len(texts[r.doc_id] or "")
        assert r.edited_sha256 == hashlib.sha256(edited[r.doc_id].encode()).hexdigest()
        assert r.edited_fingerprint == "".join(f"{x:015x}" for x in plain_sum(edited[r.doc_id]))
        assert 0 <= r.near_next <= 1
    assert fingerprints.edit_report(docs.limit(0)).collect() == []


def test_documents_without_id_or_with_a_shared_one(spark):
    rows = [(3, "aaa"), (3, "bbb"), (3, "bbb"), (3, "bbb"), (0, "ccc"), (None, "ccc"), (None, "xxx"), (None, "yyy")]
    expected = [(k, hashlib.sha256((t[:2] + after[0]).encode()).hexdigest(), t == after)
                for (k, t), (_, after) in zip(rows, rows[1:] + rows[:1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = fingerprints.edit_report(docs).collect()
    assert Counter((r.doc_id, r.edited_sha256, r.near_next == 1.0) for r in got) == Counter(expected)
    lone = fingerprints.edit_report(docs.where("doc_id = 0")).collect()
    assert [(r.doc_id, r.near_next, r.near_edited) for r in lone] == [(0, 1.0, 1.0)]
