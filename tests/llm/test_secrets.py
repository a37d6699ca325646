from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventide.llm import secrets

# All credentials below are made up for these tests.
KEY = "AKIA" + "ABCD1234" * 2
RANDOM = "aB3" + "xY7/" * 9


def plain_base(text: str) -> list[tuple[int, int, int]]:
    found = []
    assign = r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_base_kinds_match_plain_search(spark):
    texts = [f"é😀 password = 'hunter22' {KEY} x", "secret = token: abcdefgh", "Token=ab Api_Key: \"abc-def\" apikey:12345",
             "f" * 23 + " " + "0" * 24 + "g" + "a1" * 20, f"AKIA{KEY}", "AKIA short", "", None, "token=token=secret=1",
             "password=abcdef" * 300, "x" * 50_000 + " passwd:123456", "\n\npassword :  secret99\n"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    for r in secrets.with_spans(docs).collect():
        assert [(s.start, s["rank"], s.end) for s in r.spans if s["rank"] < 3] == plain_base(r.text or ""), r.text
        assert r.kind == "a"


def test_weak_parts_need_a_counterpart(spark):
    far = " word" * 100
    rows = {1: f"login: farmer7 {RANDOM}", 2: f"login: farmer7 {far} {RANDOM}", 3: f"see https://example.org/a then {RANDOM}",
            4: "login: farmer7 at https://example.org", 5: f"{RANDOM} {KEY}", 6: RANDOM, 7: f"10.0.0.1:22 password=abcdef1"}
    docs = spark.createDataFrame([*rows.items()], "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.with_spans(docs).collect()}
    assert found == {1: ["login", "random"], 2: [], 3: ["address", "random"], 4: [], 5: ["random", "access"], 6: [],
                     7: ["address", "assign"]}


def test_odd_rows(spark):
    secret, rows = "token=abcdef12", [(None, "token=abcdef12"), (None, "token=abcdef12"), (1, "token=abcdef12 "), (1, "clean"), (2, None)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, spans int")
    got = secrets.with_spans(docs, "found").select("doc_id", "text", "spans", F.size("found").alias("n")).collect()
    assert sorted((r.text or "", r.n, r.spans) for r in got) == [("", 0, 5), ("clean", 0, 5), (secret, 1, 5), (secret, 1, 5), (secret + " ", 1, 5)]
    kept = secrets.drop_secrets(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert secrets.with_spans(docs.limit(0)).collect() == []
