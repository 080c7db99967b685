import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm import gated_network as G
from reviewlake.llm import scoring as S


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    net = G.Network.new(rng.integers(1, 9, 2 * G.CLASS_WORDS), rng.integers(1, 9, 3), hidden=4, inputs=3)
    net.weights = {k: (v + rng.normal(0, 0.3, v.shape)).astype(np.float64) for k, v in net.weights.items()}
    words = rng.integers(0, 2 * G.CLASS_WORDS + 3, (5, 7))
    state = rng.normal(size=(5, 4))
    grads = net.gradients(words, state)[0]
    for name, value in net.weights.items():
        for _ in range(6):
            at = tuple(rng.integers(0, s) for s in value.shape)
            if name == "embedding":
                at = (words[0, 1], at[1])
            kept, loss = value[at], []
            for move in (1e-5, -1e-5):
                value[at] = kept + move
                loss.append(net.gradients(words, state)[2])
            value[at] = kept
            assert abs((loss[0] - loss[1]) / 2e-5 - grads[name][at]) < 1e-6, name


def test_probabilities_sum_to_one_and_scores_add_up_over_windows():
    rng = np.random.default_rng(2)
    net = G.Network.new(rng.integers(1, 9, 2 * G.CLASS_WORDS), rng.integers(1, 9, 3))
    net.weights = {k: v + rng.normal(0, 0.2, v.shape).astype(np.float32) for k, v in net.weights.items()}
    every = np.arange(2 * G.CLASS_WORDS + 3)
    state = np.repeat(rng.normal(size=(1, 32)).astype(np.float32), len(every), axis=0)
    assert abs(np.exp(net.log_probability(state, every)).sum() - 1) < 1e-4
    lengths = np.array([3, 200, 1, 70])
    words = rng.integers(0, len(every), lengths.sum())
    together, at = net.score(words, lengths, 5), 0
    for n, got in zip(lengths, together):
        state, before, want = np.zeros((1, 32), np.float32), 5, 0.0
        table = net.weights["embedding"] @ net.weights["input"] + net.weights["input bias"]
        for word in words[at:at + n]:
            state = net.step(table[[before]], state)[0]
            want += net.log_probability(state, np.array([word]))[0]
            before = word
        assert abs(want - got) < 1e-2
        at += n


def test_counts_are_exact_and_the_model_learns(spark, documents, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_DOCUMENTS", 70)
    rng = random.Random(4)
    follows = {a: rng.sample("abcdefgh", 2) for a in "abcdefgh"}  # each word is followed by one of two

    def chain(n):
        words = ["a"]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    texts = [*(chain(rng.randrange(20, 200)) for _ in range(300)), None, "", "Never Seen", "a " * 5000]
    docs = documents(texts, score=["clash"] * len(texts)).withColumn("out", F.col("doc_id") % 4 == 3)
    got = {r["doc_id"]: r for r in S.score_documents(docs, "out").collect()}
    split = [[*(t or "").encode().lower().split(), b"end"] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 4 != 3 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert abs(got[i]["base_score"] - base) < 1e-6 * max(1, abs(base))
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i]["train_tokens"] == total and got[i]["held_out"] == (i % 4 == 3)
    held = [r for i, r in got.items() if i % 4 == 3 and i < 300]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)


def test_word_order_is_learned_from_all_documents(spark, documents):
    # Only documents with the largest hashes of their ids, a fifth of them, hold words in a fixed order.
    ranked = [r["id"] for r in spark.range(2600).orderBy(F.xxhash64("id")).collect()]
    rng, texts = random.Random(6), [""] * 2600
    for place, i in enumerate(ranked):
        texts[i] = " ".join(["p q r s t u v w"] * 5 if place >= 2080 else rng.choices("abcdefgh", k=40))
    docs = documents(texts).withColumn("out", F.col("doc_id") % 50 == 0)
    ordered = [r for r in S.score_documents(docs, "out").where("held_out").collect()
               if texts[r["doc_id"]].startswith("p q")]
    assert ordered and sum(r["score"] for r in ordered) > 0.3 * sum(r["base_score"] for r in ordered)


def test_empty_table(spark, documents):
    assert S.score_documents(documents([]).withColumn("out", F.lit(False)), "out").count() == 0


def test_training_reads_the_whole_until_there_are_enough_updates(monkeypatch):
    net = G.Network.new(np.ones(G.CLASS_WORDS, np.int64), np.ones(2, np.int64), hidden=4, inputs=3)
    words = np.random.default_rng(3).integers(0, G.CLASS_WORDS + 2, 4 * 101)
    seen, gradients = [], G.Network.gradients
    monkeypatch.setattr(G.Network, "gradients", lambda self, part, state: seen.append(part) or gradients(self, part, state))
    for least, updates in ((3, 10), (10, 10), (11, 20), (25, 30)):
        seen.clear()
        net.train(words, streams=4, window=10, least_updates=least)
        assert len(seen) == updates
        assert (np.hstack([part[:, 1:] for part in seen[:10]]) == words.reshape(4, 101)[:, 1:]).all()


def test_training_needs_no_texts(spark):
    model = S.CorpusModel([])
    words = np.tile(np.arange(S.ENDINGS, dtype=np.uint16) + S.FREQUENT_WORDS, 40).tobytes()
    texts = spark.createDataFrame([(i % 2, i, False, bytearray(words)) for i in range(20)],
                                  "block int, key long, held_out boolean, words binary")
    learned = S.learned_weights(texts, 2, model, 0)
    assert all(learned[name].shape == old.shape for name, old in model.network.weights.items())
    assert not np.array_equal(learned["class"], model.network.weights["class"])
