import random

import numpy as np

from reviewlake.llm import passages as P


def prose(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(n)]


def test_smallest_in_stretch_equals_looking_at_each_stretch():
    values = np.random.default_rng(1).integers(0, 2**64, 60, dtype=np.uint64)
    got = P.smallest_in_stretch(values, np.uint64(1), 9)
    assert got.tolist() == [i + int(values[i:i + 9].argmin()) for i in range(52)]


def test_finds_exact_and_near_repeats_and_leaves_the_rest(spark, documents):
    shared, other = prose(1, 60), prose(2, 140)
    edited = [*other[:30], "changed", *other[31:55], "put", "in", *other[55:]]
    texts = [" ".join(prose(10, 200) + shared + prose(11, 90)),
             " ".join(prose(12, 40) + shared + prose(13, 300)),
             "\n".join(other), " ".join(prose(14, 500) + edited),
             " ".join(prose(15, 400)), None, "", "short text",
             " ".join(prose(16, 100) + shared[:30] + prose(17, 100)),  # too little in common
             " ".join(prose(10, 200) + shared + prose(11, 90)), *[" ".join(["é" * 3] + shared)] * 3]
    docs = documents(texts, start=["clash"] * len(texts))
    rows = P.repeated_passages(docs).collect()
    found = {r["doc_id"]: (texts[r["doc_id"]][r["start"]:r["end"]], r["first_doc"]) for r in rows}
    assert found == {1: (" ".join(shared), 0), 3: (" ".join(edited), 2), 9: (texts[9], 0),
                     10: (" ".join(shared), 0), 11: (texts[11], 10), 12: (texts[12], 10)}
    assert all(r["similarity"] >= 0.8 for r in rows)

    left = {r["doc_id"]: r for r in P.without_repeated_passages(docs).collect()}
    assert sorted(left) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]
    assert left[1]["text"].split() == prose(12, 40) + prose(13, 300) and left[0]["text"] == texts[0]
    assert left[3]["text"].split() == prose(14, 500) and left[10]["text"].strip() == "ééé"
    assert left[5]["text"] is None and left[6]["text"] == "" and left[4]["start"] == "clash"


def test_one_passage_in_many_documents(spark, documents, monkeypatch):
    shared = " ".join(prose(5, 70))
    texts = [f"{' '.join(prose(100 + i, 30 + i))} {shared}" for i in range(200)]
    rows = P.repeated_passages(documents(texts)).collect()
    assert {r["doc_id"] for r in rows if r["first_doc"] == 0} == set(range(1, 200))
    assert all(r["first_doc"] < r["doc_id"] for r in rows) and len(rows) < 2000
    monkeypatch.setattr(P, "ROWS_PER_SHARE", 7)  # frequent signatures go to several tasks
    assert sorted(P.repeated_passages(documents(texts)).collect()) == sorted(rows)
    assert P.repeated_passages(documents([])).count() == 0


def test_later_documents_share_more_than_the_first_one_has(spark, documents):
    phrase, texts = prose(20, 48), []
    for i in range(30):  # two documents with the same 52 words around a phrase that a smaller one has too
        common = [f"p{i}{w}" for w in phrase]
        passage = [f"l{i}", f"m{i}", *common, f"r{i}", f"s{i}"]
        texts += [" ".join(prose(1000 + 3 * i + k, 60) + part + prose(2000 + 3 * i + k, 60))
                  for k, part in enumerate((common, passage, passage))]
    found = {(r["doc_id"], r["first_doc"]) for r in P.repeated_passages(documents(texts)).collect()}
    assert found == {(3 * i + 2, 3 * i + 1) for i in range(30)}


def test_later_documents_nearly_share_more_than_the_first_one_has(spark, documents):
    texts = []
    for i in range(30):  # the smallest document has most of the passage, a word of which differs between the others
        phrase = prose(3000 + i, 46)
        passage = [f"l{i}", f"m{i}", f"n{i}", *phrase, f"r{i}", f"s{i}", f"t{i}"]
        edited = [*passage[:25], "changed", *passage[26:]]
        texts += [" ".join(prose(3100 + 3 * i + k, 60) + part + prose(3300 + 3 * i + k, 60))
                  for k, part in enumerate((phrase, passage, edited))]
    found = {(r["doc_id"], r["first_doc"]) for r in P.repeated_passages(documents(texts)).collect()}
    assert found == {(3 * i + 2, 3 * i + 1) for i in range(30)}


def test_stretches_of_one_word_each(spark, documents):
    texts = [" ".join(prose(40 + k, 60) + ["to"] * (40 + 20 * k) + ["at"] * (45 + 9 * k) + prose(50 + k, 60)) for k in range(2)]
    found = [(r["doc_id"], r["first_doc"], r["similarity"]) for r in P.repeated_passages(documents(texts)).collect()]
    assert (1, 0, 1.0) in found


def test_similar_passages_have_words_in_a_row_in_common():
    own = np.arange(50, dtype=np.uint64)
    other = np.delete(own, [24, 25])  # the longest common runs have 24 words
    assert P.Similarity(own, other).of(0, 50, 0, 48) == 0.8
    assert P.words_in_common(50, 0.8) == 24 and P.words_in_common(50, 1.0) == 50


def test_second_place_in_the_first_document(spark, documents):
    phrase = prose(30, 45)
    passage = prose(31, 10) + phrase + prose(32, 10)
    texts = [" ".join(prose(33, 60) + phrase + prose(34, 60) + passage + prose(35, 60)),
             " ".join(prose(36, 60) + passage + prose(37, 60))]
    found = [(r["doc_id"], r["first_doc"], r["n_words"]) for r in P.repeated_passages(documents(texts)).collect()]
    assert found == [(1, 0, 65)]


def test_passages_with_a_changed_word_are_found(spark, documents):
    texts = []
    for i in range(120):
        passage = prose(5000 + i, 50 + i % 3 * 10)
        edited = [*passage[:len(passage) // 2], "changed", *passage[len(passage) // 2 + 1:]]
        texts += [" ".join(prose(6000 + 2 * i + k, 60) + part + prose(7000 + 2 * i + k, 60))
                  for k, part in enumerate((passage, edited))]
    found = {(r["doc_id"], r["first_doc"]) for r in P.repeated_passages(documents(texts)).collect()}
    assert found == {(2 * i + 1, 2 * i) for i in range(120)}


def test_words_put_in_between_two_short_halves(spark, documents):
    texts = []
    for i, n in enumerate([6, 8, 12, 14]):
        passage = prose(8000 + i, 90)
        texts += [" ".join(prose(8100 + i, 60) + passage + prose(8200 + i, 60)),
                  " ".join(prose(8300 + i, 60) + passage[:45] + prose(8400 + i, n) + passage[45:] + prose(8500 + i, 60))]
    found = {(r["doc_id"], r["first_doc"], r["n_words"]) for r in P.repeated_passages(documents(texts)).collect()}
    # With 14 words put in, 82 of 104 shingles are shared: a similarity of 0.79.
    assert found == {(2 * i + 1, 2 * i, 90 + n) for i, n in enumerate([6, 8, 12])}


def test_equal_words_count_where_their_surroundings_differ_too_much():
    own = np.arange(300, dtype=np.uint64)
    other = own.copy()
    other[60::6] += np.uint64(1000)  # every sixth word is another one
    found = P.matched_ranges(own, other, [{"anchor": 10, "first_anchor": 10}], 50, 0.8)
    assert found == [(0, 60, 1.0)]
