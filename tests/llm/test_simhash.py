from __future__ import annotations

import random

import numpy as np
import xxhash

from eventide.llm import simhash


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    texts = ["", "  \n", "One", "one TWO", "Éa É b\x1cc d", "a b c " * 50_000, "x\x0by z w  x\x0by z"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert simhash.fingerprint(None) == 0
    row = spark.sql("select xxhash64('one two three') as h").first()
    assert simhash.fingerprint("One two three") == row.h % 2**64


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 4000, dtype="u8")
    a, b = rng.integers(0, 64, (2, 4000)).astype("u8")
    near = base ^ np.uint64(1) << a ^ np.uint64(1) << b
    (keys, rows), (near_keys, near_rows) = simhash.golay_keys(base), simhash.golay_keys(near)
    mine, theirs = set(zip(rows.tolist(), keys.tolist())), set(zip(near_rows.tolist(), near_keys.tolist()))
    assert {r for r, _ in mine & theirs} == set(range(4000))
    assert np.bincount(rows).max() <= 18


def test_links_and_components_match_all_pairs(spark, tmp_path):
    rng = random.Random(2)
    prints = {}
    for i in range(60):
        start = rng.getrandbits(64) if i % 12 else (0, 2**64 - 1, 1 << 63, 7, 1)[i // 12]
        for j in range(rng.randint(1, 5)):
            prints[i * 10 + j] = start
            for _ in range(rng.randint(1, 3)):
                start ^= 1 << rng.randrange(64)
    chain = rng.getrandbits(64)
    for i in range(32):  # each two bits from the one before
        prints[1000 + i] = chain = chain ^ 3 << 2 * i
    signed = {k: v - 2**64 if v >> 63 else v for k, v in prints.items()}
    frame = spark.createDataFrame([(v,) for v in set(signed.values())], "fingerprint long")
    found = {r.node: r.label for r in simhash.components(simhash.links(frame, f"{tmp_path}/a"), f"{tmp_path}/b").collect()}
    label = {k: found.get(v, v) for k, v in signed.items()}
    expected = plain_groups(prints)
    assert {(a, b) for a in label for b in label if label[a] == label[b]} == \
        {(a, b) for a in expected for b in expected if expected[a] == expected[b]}


def test_groups_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " w400"), (4, ""), (2, None), (7, "alone"), (7, "alone"), (None, text)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.groups(docs).collect())
    assert got == [(-1, 3), (2, 2), (3, 3), (4, 2), (5, 3), (7, 7), (7, 7), (9, 3)]
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 2, 3, 7]
    assert simhash.groups(docs.limit(0)).collect() == []
