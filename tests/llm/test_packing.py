import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import packing as P


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(path):
    tokenizer = Tokenizer.from_file(path)
    encoder = P.WordEncoder(open(path, encoding="utf-8").read())
    letters = [chr(c) for c in [*range(1, 0x250), 0x301, 0x3A3, 0x416, 0x4E2D, 0xAC00, 0x1F600, 0x2028, 0xFB01]]
    rng = random.Random(4)
    texts = ["", "It's a dog-cat, isn't it? 1234 ÀÉÎ x² ½", *("a" + c + "B" + c for c in letters),
             *("".join(rng.choices(letters + [" "] * 80, k=60)) for _ in range(300))]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(0)
    a, b = rng.random((8, 5)), rng.normal(size=8)
    x = P.nonnegative_least_squares(a, b, 5000)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -0.01).all() and abs(slope[x > 0]).max(initial=0) < 0.01


def test_pack_uses_every_token_once_and_pads_nothing():
    rng = random.Random(2)
    for n in (0, 1, 5, 400):
        lengths = [min(9000, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(n)]
        full, rest = P.pack(lengths, 2048)
        assert all(sum(p[2] for p in s) == 2048 for s in full) and sum(p[2] for p in rest) < 2048
        short = P.powers_of_two(rest)
        assert all(sum(p[2] for p in s).bit_count() == 1 for s in short)
        used = defaultdict(list)
        for i, start, length in (p for s in full + short for p in s):
            used[i] += range(start, start + length)
        assert [sorted(used[i]) for i in range(n)] == [list(range(k)) for k in lengths]
        if n == 400:  # most documents stay whole
            assert sum(len(s) for s in full) < 1.6 * n


def test_documents_come_back_whole(spark, documents, path):
    texts = ["hello world " * k for k in (1, 3000, 20, 500)] + [None, "", "hello world "]
    rows = P.pack_documents(documents(texts, ids=["clash"] * 7).repartition(2), path, size=512).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r["start"], bytes(r["ids"]), r["length"], r["doc_tokens"]) for r in rows if r["doc_id"] == i)
        ids = np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p[2] * 4 == len(p[1]) and p[3] == len(ids) for p in pieces)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 512 or end.bit_count() == 1
    assert P.pack_documents(documents([]), path).count() == 0
