import bisect
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import best_fit as B


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


def test_ids_equal_the_tokenizers(path, tokenizer):
    rng = random.Random(1)
    letters = [*"ab'sdt12.,-", *" " * 6, "\n", "\t", "\x1c", "\x85", "\xa0", " ", "é", "日", "😀"]
    texts = ["", None, " ", "  two", "end  ", "it's <|endoftext|> here", *("".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2000))]
    encoder = B.ByteEncoder(open(path, encoding="utf-8").read())
    for part in (texts[:900], texts[900:], texts[:50]):
        ids, lengths = encoder.encode(part)
        got = [a.tolist() for a in np.split(ids, np.cumsum(lengths)[:-1])]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]


def test_exact_complements_are_found():
    assert sorted(map(sorted, B.combined([60, 40, 70, 10, 20, 55, 15, 17, 13], 100))) == [
        [10, 20, 70], [13, 15, 17, 55], [40, 60]]
    assert B.combined([], 100) == []


@pytest.mark.parametrize("draw", [
    lambda r: r.randrange(1, 101), lambda r: r.randrange(51, 100), lambda r: r.choice([34, 34, 66, 99, 1]),
    lambda r: min(100, 1 + int(r.expovariate(0.1)))])
def test_every_length_is_used_once_and_little_is_wasted(draw):
    rng = random.Random(3)
    lengths = [draw(rng) for _ in range(800)]
    sequences = B.combined(lengths, 100)
    assert sorted(n for s in sequences for n in s) == sorted(lengths)
    assert max(map(sum, sequences)) <= 100
    gaps = []  # of sequences filled by best fit alone
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, n)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 100) - n)
    assert len(sequences) <= 1.01 * len(gaps)


def test_pieces_rebuild_the_documents(spark, documents, path, tokenizer, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["tea", "Cup", "of", "ünder", "\n\n", "42"], k=rng.choice([1, 9, 80, 700]))) for _ in range(120)]
    texts += [None, "", texts[0], texts[0]]
    docs = documents(texts, ids=["clash"] * 124, piece=["clash"] * 124).repartition(3)
    rows = B.pack_whole_documents(docs, path, size=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row["length"] == len(row["ids"]) // 4
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc, text in enumerate(texts):
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:i]) for i in range(len(own))]
        assert len(own) == -(-len(ids) // 64) and all(r["length"] == 64 for r in own[1:])
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 6
    assert B.pack_whole_documents(documents([]), path).collect() == []
