from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import cutting_stock, packing
from eventide.llm.bpe import load_ranks


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    """The tokenizer that the rank file stands for."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def check(spark, tokenizer, texts: list, rows: list | None = None):
    """Pack, join every document's pieces again, and return the padding and the documents cut."""
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "n long, text string, start string")
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")) + "/run"
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))
    pieces = packing.pack(df, ranks, folder).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.row.n].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.row.start == "kept" and len(p.ids) == 4 * p.length > 0
    assert sorted(docs) == list(range(len(texts)))
    for n, parts in docs.items():
        parts.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == tokenizer.encode(texts[n] or "", add_special_tokens=False).ids + [packing.END]
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.ROOM
        padding += 0 if end & (end - 1) == 0 else packing.ROOM - end
    return padding, sum(p.doc_tokens < packing.ROOM and p.length < p.doc_tokens and p.start == 0 for p in pieces)


def test_odd_texts(spark, tokenizer):
    texts = [None, "", " ", "a", "a", "  two  spaces\n and\r\n\tlines ", "x" * 30_000, "word " * 5000, "日本語の文章、" * 400,
             "<|endoftext|> is text", "a  b　c\x1c d", "don't  stop", "é̀ 👩‍👩‍👧 " * 300]
    assert check(spark, tokenizer, texts)[0] == 0


def test_no_rows(spark, tokenizer):
    assert check(spark, tokenizer, []) == (0, 0)


def test_most_documents_stay_whole(spark, tokenizer):
    rng = random.Random(3)
    texts = ["the " * min(int(rng.lognormvariate(5, 1.3)), 9000) for _ in range(6000)]
    padding, cut = check(spark, tokenizer, texts)
    assert padding == 0 and cut < 600


def test_patterns_reach_the_least_number_of_sequences():
    sizes, demand = np.array([3, 5, 7]), np.array([3000, 2000, 1000])
    used, copies = cutting_stock.patterns(sizes, demand, 10)
    assert all(used @ sizes <= 10) and all(used.T @ copies <= demand)
    # 7+3 and 5+5 fill sequences; of the 2000 threes left, three share one.
    assert copies.sum() <= 1000 + 1000 + 667 and (demand - used.T @ copies).sum() <= 10
