import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlake.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(texts, searches, k):
    """Every document scored for every search."""
    held = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    df = Counter(t for h in held for t in h)
    out = []
    for item, text in searches.items():
        scores = []
        for doc, h in enumerate(held):
            m = 10 + 90 * sum(h.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * h[t] // (1000 * h[t] + 8 * m))
                        for t in set(terms(text)) if h[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture()
def texts():
    rng = random.Random(8)
    words = [*"abcdefgh", "Zebra", "ZEBRA", "É", "é", "\x85", "x_y", "3", "日本"]
    found = [" ".join(rng.choices(words, rng.choices(range(1, 9), k=len(words)), k=rng.choice([1, 5, 40, 400]))) for _ in range(300)]
    return [*found, None, "", "--", *found[:7] * 5]


@pytest.mark.parametrize("shard", [7, 100, 10_000])
def test_equals_scoring_every_document(spark, documents, texts, monkeypatch, shard):
    monkeypatch.setattr(R, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(R, "FIRST_DEPTH", 4)
    asked = {0: "zebra a", 1: "h e é", 2: "", 3: "unheard of", 4: " ".join(texts[5:9]), None: "b, b! 日本"}
    items = spark.createDataFrame([*asked.items(), (0, "zebra a"), (4, None)], "item_id long, text string")
    docs = documents(texts, rank=["clash"] * len(texts), score=["clash"] * len(texts)).repartition(3)
    got = R.search_documents(docs, items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == by_hand(texts, asked, 10)


def test_more_searches_than_one_block_takes(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_SEARCHES", 2)
    asked = {i: f"{a} {b}" for i, (a, b) in enumerate(["ab", "cd", "ef", "gh", "zé"])}
    items = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    assert sorted(map(tuple, R.search_documents(documents(texts), items, k=3).collect()), key=str) == by_hand(texts, asked, 3)


def test_lists_are_not_read_to_the_end_if_the_best_are_known():
    """A document that leads every list is settled by their first entries."""
    class Watched(np.ndarray):
        deepest = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Watched.deepest = max(Watched.deepest, at.stop or 0)
            return super().__getitem__(at)

    docs = np.arange(1000).view(Watched)
    impacts = np.array([100] * 3 + [1] * 997)
    best, scores = R.best_by_lists([(docs, impacts), (docs, impacts)], 1000, 3, first_depth=8)
    assert best.tolist() == [0, 1, 2] and scores.tolist() == [200] * 3
    assert Watched.deepest == 8


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert R.search_documents(documents([]), items).collect() == []
    assert R.search_documents(documents(["a"]), items.limit(0)).collect() == []
    assert R.search_documents(documents([None, ""]), items).collect() == []
