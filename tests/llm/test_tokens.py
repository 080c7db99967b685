import base64
import os
import random

import pytest
import tiktoken

from reviewlake.llm import byte_bpe as B
from reviewlake.llm import token_counts as C

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(8)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", " ", "　", "7", "½", "é", "漢", "A", "!", "--",
             "\0", "\x1c", "́", "😀", "'s", "'re", "<|endoftext|>"]
    return ["", " ", "\n\n", " 's", "  's", "'s's", "''s", "it's we'll", "a" * 3000, " " * 500 + "x", "ab" * 900,
            *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000))]


def test_ids_equal_the_librarys(path, library):
    bpe = B.ByteBpe(open(path, "rb").read())
    texts = odd_texts()
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), text
        assert bpe.decode(ids, bpe.offsets(ids)) == text.encode()


def test_classes_of_all_code_points(path, library):
    bpe = B.ByteBpe(open(path, "rb").read())
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b 1{c}2 .{c}." for c in letters]
    assert [i.tolist() for i in bpe.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_documents_round_trip(spark, documents, path):
    texts = ["Hello there, it's me", None, "", "long text " * 30000, "Hello there, it's me"]
    rows = B.encode_and_decode(documents(texts, ids=["clash"] * 5), path).collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in texts]
    assert all(len(r["ids"]) == len(r["offsets"]) for r in rows) and rows[0]["offsets"][:2] == [0, 5]
    assert B.encode_and_decode(documents([]), path).count() == 0


def test_counts_equal_trying_all_spellings(spark, documents):
    scores = {"▁": -3.0, "▁a": -1.0, "a": -1.5, "b": -1.6, "ab": -2.9, "ba": -3.2, "aba": -4.0, "▁ab": -2.4, "bb": -3.1}
    lowest = min(scores.values()) - 10

    def tokens(word):
        if not word:
            return 0.0, 0
        found = [(scores[word[:i]] + s, n + 1) for i in range(1, len(word) + 1) if word[:i] in scores
                 for s, n in [tokens(word[i:])]]
        size = len(word[0].encode())
        s, n = tokens(word[1:])
        return max(found + [(s + size * lowest, n + size)], key=lambda x: round(x[0], 9))

    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(30)) for _ in range(20)]
    rows = C.count_tokens(documents([*texts, None, " \n", texts[0]], n_words=["clash"] * 23), scores).collect()
    assert [(r["n_words"], r["n_tokens"]) for r in rows[:20]] == [
        (30, sum(tokens("▁" + w)[1] for w in t.split())) for t in texts]
    assert [(r["n_words"], r["n_tokens"]) for r in rows[20:22]] == [(0, 0), (0, 0)] and rows[22]["n_tokens"] == rows[0]["n_tokens"]


def test_vocabulary_of_a_model_file():
    vocabulary = C.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert abs(sum(2.718281828459045 ** s for s in vocabulary.values()) - 1) < 1e-6
    assert C.TrieCounter(vocabulary).count(["the house"])[1].tolist() == [2]
