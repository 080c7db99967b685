import numpy as np
import xxhash

from reviewlake.llm import simhash as S


def brute_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, max_bits=2):
    """Smallest position reachable over links, by comparing all pairs."""
    near = np.bitwise_count(values[:, None] ^ values[None]) <= max_bits
    label = np.arange(len(values))
    while True:
        new = np.where(near, label[None], len(values)).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_fingerprints_follow_the_definition():
    for text in (None, "", " \n", "One", "a b", "A b\tc D é É", "x y z " * 70000):
        assert S.fingerprint(text, 3) == brute_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(3)
    base = np.array([0, 2**64 - 1, *rng.integers(0, 2**64, 5, dtype=np.uint64)], np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64)
    values = np.unique(np.concatenate([base, base[rng.integers(0, 7, 400)] ^ np.bitwise_xor.reduce(flips, axis=1)]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    label = list(range(len(values)))
    links = [(at[r["a"]], at[r["b"]]) for r in S.linked_fingerprints(frame).collect()]
    assert all(np.bitwise_count(values[a] ^ values[b]) <= 2 for a, b in links)
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(values)


def test_a_large_cell_is_connected_with_few_links():
    values = np.array(sorted({0, *(1 << i | 1 << j for i in range(40) for j in range(i))}), np.uint64)
    a, b = S.close_pairs(values, 2)
    assert len(a) == len(values) - 1 and {*a.tolist(), *b.tolist()} == set(values.tolist())


def test_groups_and_survivors_with_odd_rows(spark, documents):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = ["unique words here now", None, long, "", long + " more", long, "something else entirely different"]
    docs = documents(texts, fingerprint=["clash"] * 7)
    got = {r["doc_id"]: r["component_id"] for r in S.near_duplicate_groups(docs).collect()}
    want = components(np.array([brute_fingerprint(t) for t in texts], np.uint64))
    assert [got[i] for i in range(7)] == want and want[5] == 2 and want[3] == 1
    kept = S.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))
    assert S.near_duplicate_groups(documents([])).count() == 0
