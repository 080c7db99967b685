"""Language identification of whole texts, including texts that mix languages.

Every word gets a score per language: the log-likelihood of its letter trigrams under naive Bayes.
The word's script first narrows the candidates: a language that is hardly ever written in that
script cannot win the word. A Viterbi pass over the words, which charges a penalty for each change
of language, then labels spans; the language with most letters names the document.

Defined results: a null text, or one without a letter, is ``und`` with score 0 and no spans. Words
in a script that no learned language uses favour none, so a text of only such words gets the
language listed first. Equal letter counts go to the alphabetically first language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reviewlake.llm.batches import add_columns

UNDETERMINED = "und"
WORD = re.compile(r"\S+")
# First and last code point of the blocks that hold a script's letters.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
RULED_OUT = -50.0
CACHED_WORDS = 500_000
# New words are scored in parts of this size, which bounds the memory for the scores of their trigrams.
SCORED_WORDS = 10_000


def letters_of(word: str) -> str:
    """The letters of a word between white space, in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


@lru_cache(maxsize=65536)
def script_of(letter: str) -> str:
    point = ord(letter)
    return next((name for name, blocks in SCRIPTS.items() for a, b in blocks if a <= point <= b), "other")


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass
class LanguageProfiles:
    """What was learned: per trigram the log-probability in each language, and who uses which script."""

    languages: list[str]
    grams: dict[str, np.ndarray]
    unseen: np.ndarray
    scripts: dict[str, np.ndarray]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id",
                   texts_per_language: int = 1000, chars_per_script_share: float = 0.01) -> LanguageProfiles:
    """Fit the profiles on at most ``texts_per_language`` texts of each label.

    The sample is the texts with the smallest hash of ``order``, so it is the same on every run.
    Trigrams are counted by Spark; only their counts per language reach the driver.
    """
    hashed = F.xxhash64(F.col(order))
    ranked = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
              .select(F.col(order).alias("id"), F.col(lang).alias("lang"), hashed.alias("h"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "id")))
              .where(F.col("n") <= texts_per_language))
    sample = (labelled.select(F.col(order).alias("id"), F.col(text).alias("text"))
              .join(F.broadcast(ranked.select("id", "lang")), "id"))

    def count(batches):
        for batch in batches:
            counts: dict[tuple[str, str], int] = {}
            for label, value in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for word in value.split():
                    for gram in trigrams(letters_of(word)):
                        counts[label, gram] = counts.get((label, gram), 0) + 1
            yield pa.RecordBatch.from_pydict({"lang": [k[0] for k in counts], "gram": [k[1] for k in counts],
                                              "n": pa.array(counts.values(), pa.int64())})

    counted = (sample.select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r["lang"] for r in counted})
    at = {name: i for i, name in enumerate(languages)}
    table: dict[str, np.ndarray] = {}
    written: dict[str, np.ndarray] = {}
    for r in counted:
        table.setdefault(r["gram"], np.zeros(len(languages)))[at[r["lang"]]] += r["n"]
        letter = r["gram"][1]
        written.setdefault(script_of(letter), np.zeros(len(languages)))[at[r["lang"]]] += r["n"]
    totals = sum(table.values(), np.zeros(len(languages))) + 0.5 * (len(table) + 1)
    return LanguageProfiles(
        languages, {g: np.log((n + 0.5) / totals) for g, n in table.items()}, np.log(0.5 / totals),
        {s: n >= chars_per_script_share * sum(written.values()) for s, n in written.items()})


class Labeller:
    """Scores words and labels spans with given profiles; one per task, with a bounded word cache."""

    def __init__(self, profiles: LanguageProfiles, switch_penalty: float):
        self.p, self.penalty = profiles, switch_penalty
        self.gram_rows = {gram: i for i, gram in enumerate(profiles.grams)}
        self.gram_scores = np.array([*profiles.grams.values(), profiles.unseen])
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.p.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Score words not met before."""
        parts = [self._scored(words[i:i + SCORED_WORDS]) for i in range(0, len(words), SCORED_WORDS)]
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.scores = np.concatenate([self.scores, *(scores for scores, _ in parts)])
        self.letters = np.concatenate([self.letters, *(letters for _, letters in parts)])

    def _scored(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed trigram scores, within the languages that use the word's script, and the number of letters."""
        unseen, row_of = len(self.gram_rows), self.gram_rows.get
        bare = [letters_of(w) for w in words]
        grams = np.array([row_of(g, unseen) for w in bare for g in trigrams(w or "-")], np.int64)
        letters = np.fromiter(map(len, bare), np.int64, len(bare))
        sizes = np.maximum(letters, 1)
        scores = np.add.reduceat(self.gram_scores[grams], np.cumsum(sizes) - sizes, axis=0)
        nobody = np.zeros(len(self.p.languages), bool)
        users = np.array([self.p.scripts.get(script_of(w[0]), nobody) if w else nobody for w in bare])
        scores -= np.where(users, scores, -np.inf).max(axis=1, keepdims=True, initial=-1e9)
        scores = np.where(users, np.maximum(scores, RULED_OUT), RULED_OUT)
        scores[~users.any(axis=1)] = 0
        return scores.astype(np.float32), letters

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word of all texts its language number and letters, and per text its number of words."""
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        found = [text.split() if text else [] for text in texts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        words = list(chain.from_iterable(found))
        new = list(set(words).difference(self.rows))
        if new:
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return best_path(self.scores[rows], lengths, self.penalty), self.letters[rows], lengths


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels for many sequences at once.

    ``scores`` holds the rows of all sequences one after another. Step t handles the t-th row of
    every sequence that is long enough; sequences are taken longest first, so those are a prefix.
    """
    labels = np.zeros(len(scores), np.int16)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return labels
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths[order[0]])
    active = len(order) - np.searchsorted(np.sort(lengths[order]), np.arange(longest), side="right")
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    best = scores[starts].astype(np.float64)
    for t in range(1, longest):
        a = active[t]
        now = best[:a]
        top = now.argmax(axis=1)
        jump = (now[np.arange(a), top] - penalty)[:, None]
        back[starts[:a] + t] = np.where(now >= jump, own, top[:, None])
        best[:a] = np.maximum(now, jump) + scores[starts[:a] + t]
    state = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        a = active[t]
        rows = starts[:a] + t
        labels[rows] = state[:a]
        state[:a] = back[rows, state[:a]]
    return labels


def spans_of(text: str, labels: np.ndarray, languages: list[str]) -> list[dict]:
    """Character ranges of one language each, from its first word to the next language's first word.

    The last range ends with the text. Only texts that change language are searched for positions.
    """
    if not len(labels):
        return []
    changes = np.flatnonzero(np.diff(labels)) + 1
    starts = [0]
    if len(changes):
        matches = [m.start() for m in WORD.finditer(text)]
        starts += [matches[i] for i in changes]
    return [{"start": a, "end": b, "lang": languages[labels[i]]}
            for a, b, i in zip(starts, [*starts[1:], len(text)], [0, *changes])]


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("lang", T.StringType())]))
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text",
                       switch_penalty: float = 12.0, spans: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (share of the letters in that language) and ``lang_spans``.

    ``spans=False`` leaves out the last column and the second look at each text that it costs. Profiles without any
    language, as learned from documents without labels, leave all texts undetermined, with score 0 and no spans.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    if spans:
        fields.append(T.StructField("lang_spans", SPANS))

    def start():
        names = profiles.languages
        if not names:
            nothing = {"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}
            return lambda texts: {f.name: pa.array([nothing[f.name]] * len(texts), ARROW_SPANS if f.name == "lang_spans" else None)
                                  for f in fields}
        labeller = Labeller(profiles, switch_penalty)

        def compute(texts):
            labels, letters, lengths = labeller.label(texts)
            doc = np.repeat(np.arange(len(texts)), lengths)
            share = np.bincount(doc * len(names) + labels, letters, len(texts) * len(names)).reshape(len(texts), -1)
            total = share.sum(axis=1)
            top = share.argmax(axis=1)
            new = {"lang_pred": pa.array([names[i] if n else UNDETERMINED for i, n in zip(top, total)], pa.string()),
                   "score": pa.array(share.max(axis=1) / np.maximum(total, 1))}
            if spans:
                ends = np.cumsum(lengths)
                new["lang_spans"] = pa.array([spans_of(x or "", labels[e - n:e], names)
                                              for x, e, n in zip(texts, ends, lengths)], ARROW_SPANS)
            return new

        return compute

    return add_columns(docs, text, T.StructType(fields), start)
