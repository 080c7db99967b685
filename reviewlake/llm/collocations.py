"""Phrases of two to four words that occur together more often than their parts, per language.

Frequent phrases are found by Toivonen's method. A bounded sample proposes phrases. One pass over all documents
then counts the proposals and their negative border: every phrase whose parts, one word shorter, are both
proposed, single words included. If a phrase of the border turns out to be frequent, its extensions were not
looked at, so the proposals are widened by what was found and another pass counts what is new, until no such
phrase is left. Since a phrase is never more frequent than its parts, none is missed.

Proposals are kept as a bit table of fixed size over hashes, so what the tasks are sent does not grow with the
data. Where two phrases share a bit, some are counted needlessly. Likewise the passes add up hashes, which
can only count too much; a last pass counts the phrases found once more by their words, and those counts are exact.

Defined results: texts are cut at ``. , ; : ! ?`` and at line breaks, and phrases do not cross a cut. Words are
what stands between spaces and tabs, A-Z in lower case. Documents without a language belong to ``und``. Null
and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.functions.measures import floor_div
from reviewlake.llm.batches import by_size

LONGEST = 4
SAMPLE_DOCUMENTS = 5_000
# Proposals need this share of the frequency that the sample lets expect; a low one saves later passes.
PROPOSED_FROM = 0.5
TABLE_BITS = 26
# What each byte is to a text: 2 cuts it, 1 separates words, 0 belongs to a word.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")], KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 1, 2
# Two independent hashes of words: random values of their bytes, weighted by powers of BASE.
BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 64, (2, 256), np.uint64, endpoint=False)
BASE = 0x5851F42D4C957F2D
BATCH_BYTES = 7 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse, modulo 2^64."""
    found = np.empty((2, size), np.uint64)
    found[0], found[1] = BASE, pow(BASE, -1, 1 << 64)
    found[:, 0] = 1
    return tuple(np.cumprod(found, axis=1, out=found))


class Words:
    """All words of a batch of texts, as places in the joined bytes."""

    def __init__(self, batch: pa.RecordBatch):
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        self.joined = b"\n".join([*texts, b""]).lower()
        data = np.frombuffer(self.joined, np.uint8)
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))  # the last byte is never a word's
        self.starts, self.ends = edges[::2], edges[1::2]
        self.cuts = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        in_text = np.diff(np.searchsorted(self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])))
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), in_text)
        self.data = data

    def hashes(self, number: int) -> np.ndarray:
        up, down = powers(1 << max(21, len(self.data).bit_length()))
        sums = np.cumsum(BYTE_VALUES[number][self.data] * up[:len(self.data)])
        found = (sums[self.ends - 1] - np.where(self.starts > 0, sums[self.starts - 1], 0)) * down[self.starts]
        return (found ^ found >> np.uint64(32)) * MIX

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two words and so on: where phrases start, and a hash of the phrase for every word."""
        codes = self.hashes(0)
        codes ^= codes >> np.uint64(29)
        lang_codes = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in self.langs], np.uint64)
        mixed = codes ^ lang_codes[self.lang]
        yield np.arange(len(codes)), mixed
        for n in range(1, LONGEST):
            mixed = (mixed[:-1] ^ mixed[:-1] >> np.uint64(29)) * MIX + codes[n:]
            mixed ^= mixed >> np.uint64(32)
            yield np.flatnonzero(self.cuts[n:] == self.cuts[:len(self.cuts) - n]), mixed


def in_table(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bits = codes >> np.uint64(64 - TABLE_BITS)
    return table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) != 0


def as_table(codes: DataFrame) -> np.ndarray:
    """The bit table of a column ``code``. At most 2^(TABLE_BITS - 6) rows come to the driver."""
    bit = F.shiftrightunsigned("code", 64 - TABLE_BITS)
    rows = (codes.groupBy(F.shiftright(bit, 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits"))
            .toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def over_batches(docs: DataFrame, schema: str, count: Callable[[Words], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", BATCH_BYTES):
            yield count(Words(batch))

    return docs.mapInArrow(run, schema)


def phrase_counts(docs: DataFrame, table: np.ndarray | None, counted: np.ndarray | None) -> DataFrame:
    """Hashes of phrases and how often they occur: those whose parts are both in ``table`` and not both in ``counted``.

    Without ``table`` all phrases count, without ``counted`` also single words.
    """
    def count(words: Words) -> pa.RecordBatch:
        found, shorter = [], None
        for at, mixed in words.phrases():
            if shorter is None:
                at = at if counted is None else at[:0]
            elif table is not None:
                proposed = in_table(table, shorter)
                at = at[proposed[at] & proposed[at + 1]]
                if counted is not None:
                    at = at[~(in_table(counted, shorter[at]) & in_table(counted, shorter[at + 1]))]
            found.append(mixed[at])
            shorter = mixed
        found, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["code", "n"])

    return over_batches(docs, "code long, n long", count).groupBy("code").agg(F.sum("n").alias("n"))


def frequent_table(docs: DataFrame, least: int, sample: DataFrame, expected: float) -> np.ndarray:
    """A bit table that holds every phrase with at least ``least`` occurrences."""
    proposed = as_table(phrase_counts(sample, None, None).where(F.col("n") >= expected))
    found, counted = np.zeros_like(proposed), None
    while True:
        new = as_table(phrase_counts(docs, proposed, counted).where(F.col("n") >= least))
        found |= new
        if not (new & ~proposed).any():
            return found
        proposed, counted = proposed | new, proposed


def exact_counts(docs: DataFrame, table: np.ndarray, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases in ``table`` with at least ``least`` occurrences; for the empty
    phrase, the number of words in the language."""
    def count(words: Words) -> pa.RecordBatch:
        lang, phrase, n = [np.arange(len(words.langs))], [b""] * len(words.langs), [np.bincount(words.lang, minlength=len(words.langs))]
        second = words.hashes(1)
        for size, (at, mixed) in enumerate(words.phrases()):
            at = at[in_table(table, mixed[at])]
            _, first, same = np.unique(mixed[at], return_index=True, return_inverse=True)
            # Different phrases with one hash are told apart by the other.
            other = sum((second[at + k] * np.uint64(2 * k + 1) for k in range(size + 1)), np.zeros(len(at), np.uint64))
            if (other != other[first][same]).any():
                _, first, same = np.unique(np.column_stack([mixed[at], other]), axis=0, return_index=True, return_inverse=True)
            lang.append(words.lang[at[first]])
            spans = zip(words.starts[at[first]].tolist(), words.ends[at[first] + size].tolist())
            phrase += [b" ".join(words.joined[a:b].split()) for a, b in spans]
            n.append(np.bincount(same, minlength=len(first)))
        return pa.RecordBatch.from_arrays(
            [pa.array(words.langs, pa.string()).take(pa.array(np.concatenate(lang))),
             pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(np.concatenate(n).astype(np.int64))],
            names=["lang", "phrase", "n"])

    return (over_batches(docs, "lang string, phrase string, n long", count).groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def part(words: str, start: F.Column | int, n: F.Column | int) -> F.Column:
    return F.array_join(F.slice(words, start, n), " ")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of several words with its weakest cut: ``lang, phrase, a, l, r, score``."""
    words = F.split("phrase", " ")
    several = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cut = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part("words", 1, F.col("k")).alias("first"),
        part("words", F.col("k") + 1, F.size("words")).alias("rest"))
    for name, side in (("l", "first"), ("r", "rest")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    score = floor_div(wide("a") * 2_000_000, wide("l") + wide("r")).cast("long")
    return (cut.withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def most_frequent_extension(counts: DataFrame) -> DataFrame:
    """For every phrase of several words inside a longer one: the count of the most frequent such, ``longer``."""
    words = counts.select("lang", "n", F.split("phrase", " ").alias("words")).where(F.size("words") > 2)
    inner = words.withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    return (inner.select("lang", part("words", F.col("start"), F.col("size")).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", least: int = 30,
                 top: int = 2000, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase needs ``least`` occurrences. Its score compares them with those of its two parts at the weakest cut.
    It is left out if a longer phrase accounts for four fifths of its occurrences. Columns: ``lang``, ``rank``
    (from 1), ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of the parts), ``n`` (words in the language)
    and ``score``. ``sample_documents`` bounds the sample that proposes phrases; the result does not depend on
    it. The session needs a checkpoint folder.
    """
    plain = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    share = min(1.0, sample_documents / max(1, plain.count()))
    sample = plain.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    table = frequent_table(plain, least, sample, max(1.0, least * share * PROPOSED_FROM))
    counts = exact_counts(plain, table, least).checkpoint()
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("words in all"))
    counts = counts.where("phrase != ''")
    kept = (scored_phrases(counts).join(most_frequent_extension(counts), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * 80)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("words in all").alias("n"), "score"))
