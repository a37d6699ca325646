from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from eventide.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def whole(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def merged(piece: bytes, ranks) -> list[int]:
    """Plain BPE: join the pair of lowest rank until no pair is known."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_words_encode_as_whole_texts_do(ranks, whole):
    rng, encoder = random.Random(3), bpe.WordEncoder(ranks)
    marks = ["a", "It's", " ", "  ", "\n", "\t", " ", " ", "\u0085", "\x1c", "\x1f", "7", "é", "中文", "'s", "!?", "😀"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 12))) for _ in range(6000)]
    texts += [f"a{chr(c)}{chr(c)} b {chr(c)}" for c in range(1, 0x3100)]
    for text in texts:
        head, rest = bpe.words_of(text)
        got = b"".join(map(encoder, [*head, *(" " + w for w in rest)]))
        assert np.frombuffer(got, "<u4").tolist() == whole.encode_ordinary(text), repr(text)
    assert np.frombuffer(encoder(" thanedble"), "<u4").tolist() == merged(b" thanedble", ranks)


def test_corpus_round_trip_with_odd_rows(spark, ranks, whole):
    texts = ["", None, "one two  two\n\nthree ", "one two  two\n\nthree ", " lead", "x" * 70_000, "word " * 30_000, "\n "]
    rows = [(None if i == 2 else i // 2, t, f"keep{i}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block int").repartition(3)
    coded = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted((r.block, r.decoded.decode()) for r in coded) == [(i, t or "") for i, t in enumerate(texts)]
    for r in coded:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(r.text or "")
    digests = bpe.token_digests(docs, ranks).collect()
    assert len(digests) == len(texts)
    assert sum(r.ids_sha256 == hashlib.sha256(b"").hexdigest() and r.n_tokens == 0 for r in digests) == 2
    assert bpe.token_digests(docs.limit(0), ranks).collect() == []
