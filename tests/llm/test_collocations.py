import random
import re
from collections import Counter

import pytest

from reviewlake.llm import collocations as C


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_hand(rows, least, top):
    """The same rules with plain dictionaries: (lang, rank, phrase, a, l, r, n, score)."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    counts = {k: a for k, a in counts.items() if a >= least}
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1:
            cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            inside = any(other == lang and len(longer) > len(words) and 100 * b >= 80 * a
                         and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                         for (other, longer), b in counts.items())
            if not inside:
                found.setdefault(lang, []).append(
                    (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                  for lang, rows in found.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("sample", [1, 40, 10_000])
def test_equals_counting_everything(spark, documents, sample):
    rng = random.Random(sample)
    words = ["the", "The", "of", "New", "York", "x y", "é", "É", "z", "\x1c", "a-b", "of"]
    join = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "?"])
    texts = ["".join(rng.choice(words) + join() for _ in range(rng.randrange(60))) for _ in range(90)]
    texts += ["new york stock exchange"] * 9 + [None, "", " ", "...,"]
    langs = [rng.choice(["en", "en", "de", None, "und"]) for _ in texts]
    got = C.collocations(documents(texts, lang=langs, n=langs, phrase=langs), least=5, top=25, sample_documents=sample)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == by_hand(zip(texts, langs), 5, 25)


def test_nothing_to_find(spark, documents):
    assert C.collocations(documents([], lang=[])).collect() == []
    assert C.collocations(documents([None, "only once"], lang=[None, "en"])).collect() == []
