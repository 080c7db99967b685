"""Passages that occur in more than one document, exactly or nearly so.

A passage is a run of words; its similarity to another is the Jaccard similarity of their five-word
shingles. Every changed place costs several shingles, so two similar passages always have a certain
number of words in a row in common: 24 for passages of 50 words and a similarity of 0.8. Each document is
therefore cut into compact windows: every stretch of that many words is represented by the run of about half
its length with the smallest hash, and all stretches with the same one form a window, a node of the Cartesian
tree over the hashes. Documents with similar passages share a window's run, the window's signature.

First, every window is compared with the first one of its signature, in the smallest document. The comparison
extends the match word by word and then checks the similarity exactly. The smallest document may hold only a
part of what later ones share. So windows that lie in no repeat found are compared with all others of their
signature: those with equal surroundings with the first of them, and different surroundings with each other
if they have that many words in a row in common. A shorter phrase in many places thus makes no pairs. Documents
with equal texts are settled first, by digest.

Defined results: null texts and texts shorter than a passage have no passages. Repeats inside one
document are not reported. Words are what stands between ASCII white space, A-Z in lower case.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.batches import by_size
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.session import scratch_path

SHINGLE = 5
POSITION_BITS = 24
CACHED_WORDS = 400_000
# A signature with more rows than this is dealt over several tasks.
ROWS_PER_SHARE = 20_000
# Texts are hashed together up to this many bytes, so that arrays stay in the processor's cache.
HASHED_BYTES = 1 << 20
SPACE = " \t\n\v\f\r"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """A 64-bit hash per word; ``known`` remembers them between texts."""
    if len(known) > CACHED_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words."""
    n = max(0, len(words) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ words[i:i + n]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def smallest_in_stretch(shingles: np.ndarray, multiplier: np.uint64, width: int) -> np.ndarray:
    """For each stretch of ``width`` shingles, the position of the one that comes first in this order.

    These are the nodes of the Cartesian tree that span at least ``width`` shingles: a node's
    compact window is where its position stands.
    """
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = (shingles * multiplier & ~low) | np.arange(len(shingles), dtype=np.uint64)
    span = 1
    while span < width:  # minima over stretches of span elements, doubled until they cover width
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    return (best & low).astype(np.int64)


def smallest_positions(shingles: np.ndarray, multiplier: np.uint64, width: int) -> np.ndarray:
    """As ``smallest_in_stretch``, for any number of shingles."""
    step = 1 << POSITION_BITS - 1
    parts = [smallest_in_stretch(shingles[at:at + step + width - 1], multiplier, width) + at
             for at in range(0, len(shingles) - width + 1, step)]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def words_in_common(min_words: int, min_similarity: float) -> int:
    """How many words in a row two similar passages have in common at least.

    Between two common stretches either passage has at least four shingles that the other lacks.
    """
    least = min_words
    for shingles in range(max(1, min_words - SHINGLE + 1), 20 * min_words):
        for gaps in range(shingles // (SHINGLE - 1) + 1):
            common = max(1, math.ceil(min_similarity * (shingles + (SHINGLE - 1) * gaps) - 1e-9))
            if common > shingles - (SHINGLE - 1) * gaps:
                break
            least = min(least, math.ceil(common / (gaps + 1)) + SHINGLE - 1)
    return least


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, five or more."""
    shingles = shingle_hashes(words)
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in [*range(0, size - SHINGLE, SHINGLE), size - SHINGLE]:
        mixed = (mixed ^ shingles[i:i + n]) * np.uint64(0xD1342543DE82EF95)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def compact_windows(words: np.ndarray, lengths: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, text number and place of every compact window in texts that follow each other in ``words``.

    Every ``stretch`` words in a row hold the run of one window; its place is the position of its first word.
    """
    ends = np.cumsum(lengths)
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.flatnonzero(text_of[:max(0, len(words) - stretch + 1)] == text_of[stretch - 1:])
    runs = run_hashes(words, run_size(stretch))
    at = smallest_positions(runs, np.uint64(0x9FB21C651E98DF25), stretch - run_size(stretch) + 1)[inside]
    at = at[np.diff(at, prepend=-1) != 0]
    at = at[ends_and_steps(runs[at], at, text_of[at], stretch)]
    return runs[at], text_of[at], at - (ends - lengths)[text_of[at]]


def ends_and_steps(keys: np.ndarray, at: np.ndarray, texts: np.ndarray, step: int) -> np.ndarray:
    """Which windows to keep where one signature follows itself, as in a word written many times.

    That is the first and the last one, which lie alike in all texts, and one for every ``step`` words between them.
    """
    new = np.append(True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1]))[:len(keys)]
    since = (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // step
    return new | np.append(new[1:], True)[:len(keys)] | (np.diff(since, prepend=0) != 0)


def run_size(stretch: int) -> int:
    return max(SHINGLE, stretch // 2 + 1)


def window_rows(docs: DataFrame, stretch: int) -> DataFrame:
    """Rows ``signature``, ``doc``, ``place`` for the compact windows of a table with ``doc`` and ``text``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in by_size(batches, "text", HASHED_BYTES):
            split = [text.encode().lower().split() for text in batch.column("text").to_pylist()]
            words = word_hashes([*chain.from_iterable(split)], known)
            keys, texts, places = compact_windows(words, np.fromiter(map(len, split), np.int64), stretch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("doc").take(pa.array(texts)),
                 pa.array(places.astype(np.int32))], names=["signature", "doc", "place"])

    return docs.mapInArrow(run, f"signature long, doc {docs.schema['doc'].dataType.simpleString()}, place int")


def surroundings(docs: DataFrame, min_words: int, stretch: int) -> DataFrame:
    """What stands around given windows, for a table with ``doc``, ``text`` and ``windows``.

    ``around`` is a hash of all words that a passage of ``min_words`` with the window can have, ``runs`` one for each
    ``stretch`` words in a row that hold it. Windows of one document with equal signature and surroundings make one
    row; it is ``open`` if one of them is.
    """
    size = run_size(stretch)
    before = np.arange(stretch - size + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in by_size(batches, "text"):
            for i, row in enumerate(batch.to_pylist()):
                words = word_hashes(row["text"].encode().lower().split(), known)
                stretches = run_hashes(words, stretch)
                kept: dict[tuple[int, int], tuple] = {}
                for window in sorted(row["windows"], key=lambda w: (not w["open"], w["place"])):
                    place = window["place"]
                    near = words[max(0, place + size - min_words):place + min_words]
                    key = window["signature"], xxhash.xxh3_64_intdigest(near.tobytes()) >> 1
                    if key not in kept:
                        some = before[(before <= place) & (place - before < len(stretches))]
                        runs = stretches[place - some] + some.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
                        kept[key] = place, window["open"], runs.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in kept], pa.int64()), batch.column("doc").take(pa.array([i] * len(kept), pa.int64())),
                     pa.array([k[1] for k in kept], pa.int64()), pa.array([v[0] for v in kept.values()], pa.int32()),
                     pa.array([v[1] for v in kept.values()], pa.bool_()),
                     pa.array([v[2] for v in kept.values()], pa.list_(pa.int64()))],
                    names=["signature", "doc", "around", "place", "open", "runs"])

    return docs.mapInArrow(run, f"signature long, doc {docs.schema['doc'].dataType.simpleString()}, around long, place int, "
                                "open boolean, runs array<long>")


def pairs_alike(windows: DataFrame) -> DataFrame:
    """Pairs of windows, given as rows of ``surroundings``, that can lie in similar passages.

    Those with equal surroundings are paired with the first of them, and the first ones with each other if they
    lie alike in equal words of the length that similar passages have in common.
    """
    first = F.min(F.struct("doc", "place")).over(Window.partitionBy("signature", "around"))
    windows = windows.withColumn("first", first)
    copies = (windows.where("open and doc != first.doc")
              .select("doc", "place", F.col("first.doc").alias("first_doc"), F.col("first.place").alias("first_place")))
    firsts = windows.where("doc = first.doc and place = first.place").select("doc", "place", "open", F.explode("runs").alias("run"))
    earlier = firsts.select("run", F.col("doc").alias("first_doc"), F.col("place").alias("first_place"))
    different = (firsts.where("open").join(earlier, "run").where("first_doc < doc")
                 .select("doc", "place", "first_doc", "first_place").distinct())
    return copies.unionByName(different)


def reach(own: np.ndarray, other: np.ndarray, give_up: int = 12) -> int:
    """How many words a match goes on: up to the best balance of equal (+1) and other words (-4)."""
    n, size = min(len(own), len(other)), 64
    while n:
        size = min(n, 4 * size)  # most matches end soon, so only a part of a long text is looked at
        balance = np.cumsum(np.where(own[:size] == other[:size], 1, -4))
        lost = np.maximum.accumulate(np.maximum(balance, 0)) - balance > give_up
        end = int(lost.argmax()) if lost.any() else size
        if end < size or size == n:
            balance = balance[:end]
            return int(balance.argmax()) + 1 if len(balance) and balance.max() > 0 else 0
    return 0


def ten_words(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ten words."""
    shingles = shingle_hashes(words)
    return shingles[:-SHINGLE] * np.uint64(0x9FB21C651E98DF25) ^ shingles[SHINGLE:]


def resumed(own: np.ndarray, other: np.ndarray) -> tuple[int, int] | None:
    """How many words to pass over in either sequence until ten are equal, given hashes of ten; fewest in all."""
    _, i, j = np.intersect1d(own, other, return_indices=True)
    best = int((i + j).argmin()) if len(i) else None
    return None if best is None else (int(i[best]), int(j[best]))


class Similarity:
    """The Jaccard similarity of the shingles of two word ranges, in time that follows the ranges' lengths."""

    def __init__(self, own: np.ndarray, other: np.ndarray):
        shingles = np.concatenate([shingle_hashes(own), shingle_hashes(other)])
        order = np.argsort(shingles)
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.cumsum(np.diff(shingles[order], prepend=shingles[order][:1]) != 0)
        self.own, self.other = np.split(numbers, [max(0, len(own) - SHINGLE + 1)])
        self.last, self.seen = np.zeros(len(order) + 1, np.int64), np.zeros(len(order) + 1, bool)

    def distinct(self, numbers: np.ndarray) -> np.ndarray:
        at = np.arange(len(numbers))
        self.last[numbers] = at
        return numbers[self.last[numbers] == at]

    def of(self, start: int, end: int, other_start: int, other_end: int) -> float:
        x = self.distinct(self.own[start:max(start, end - SHINGLE + 1)])
        y = self.distinct(self.other[other_start:max(other_start, other_end - SHINGLE + 1)])
        self.seen[x] = True
        common = int(self.seen[y].sum())
        self.seen[x] = False
        return common / max(1, len(x) + len(y) - common)


def extended(own: np.ndarray, other: np.ndarray, own_tens: np.ndarray, other_tens: np.ndarray,
             gap: int) -> list[tuple[int, int, float]]:
    """Where a match of two word sequences from their starts can end: after each matched stretch.

    Stretches have changed words in them, and up to ``gap`` words put in or left out between them. The third
    value is the stretch's length for each word passed over before it.
    """
    x = y = 0
    ends, passed = [], 0
    while True:
        step = reach(own[x:], other[y:])
        x, y = x + step, y + step
        ends.append((x, y, step / max(1, passed)))
        detour = resumed(own_tens[x:x + gap + 1], other_tens[y:y + gap + 1])
        if not detour:
            return ends
        x, y, passed = x + detour[0], y + detour[1], sum(detour)


def matched_ranges(own: np.ndarray, other: np.ndarray, anchors: list[dict], min_words: int,
                   min_similarity: float) -> list[tuple[int, int, float]]:
    """Word ranges of ``own`` that repeat a passage of ``other``, given pairs of equal shingles."""
    found, settled = [], []
    # With more words than this between two stretches, one of them is long enough by itself or the whole differs
    # too much.
    gap = int(2 * min_words * (1 - min_similarity) / max(min_similarity, 0.1)) + 1

    alike_in = Similarity(own, other)
    tens, other_tens = ten_words(own), ten_words(other)
    back, other_back = ten_words(own[::-1]), ten_words(other[::-1])

    for a, b in sorted({(x["anchor"], x["first_anchor"]) for x in anchors}):
        if any(m[0] <= a < m[1] and m[2] <= b < m[3] for m in settled):
            continue
        right = extended(own[a:], other[b:], tens[a:], other_tens[b:], gap)
        left = extended(own[:a][::-1], other[:b][::-1], back[len(own) - a:], other_back[len(other) - b:], gap)
        while True:
            match = a - left[-1][0], a + right[-1][0], b - left[-1][1], b + right[-1][1]
            long_enough = match[1] - match[0] >= min_words
            if long_enough and (alike := alike_in.of(*match)) >= min_similarity:
                found.append((match[0], match[1], alike))
                break
            if len(left) == len(right) == 1:
                if long_enough:  # what is equal word by word around the anchor may still do
                    after, before = (int(np.append(x[:n] != y[:n], True).argmax()) for x, y, n in (
                        (own[a:], other[b:], min(len(own) - a, len(other) - b)),
                        (own[:a][::-1], other[:b][::-1], min(a, b))))
                    match = a - before, a + after, b - before, b + after
                    if after + before >= min_words:
                        found.append((match[0], match[1], 1.0))
                break
            # Too different as a whole: leave out the outer stretch that costs most for its length.
            outer = min((side for side in (left, right) if len(side) > 1), key=lambda side: side[-1][2])
            outer.pop()
        settled.append(match)
    return found


def with_first_place(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows whose signature occurs in several documents, each with the first place of the smallest one; as a written table."""
    shared = (rows.groupBy("signature").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last"), F.count("*").alias("n"))
              .where("first_doc != last")
              .select("signature", "first_doc", F.ceil(F.col("n") / ROWS_PER_SHARE).cast("int").alias("shares")))
    repeated = written(spark, rows.join(broadcast_if_small(written(spark, shared)), "signature")
                       .withColumn("share", F.pmod(F.hash("doc", "place"), "shares")))
    firsts = (repeated.where("doc = first_doc").groupBy("signature", "shares").agg(F.min("place").alias("first_place"))
              .select("signature", "first_place", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    return written(spark, repeated.join(firsts, ["signature", "share"])
                   .select("signature", "doc", "place", "first_doc", "first_place"))


def written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the session's shared folder, so that a lost executor costs no earlier step."""
    path = scratch_path(spark, "passages")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
                      min_similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (by ``key``) also has.

    Columns: ``key``; ``start`` and ``end``, character positions in the text; ``n_words``; ``first_doc``,
    the earlier document; ``similarity``. Ranges of one document may overlap. ``key`` must be unique and
    not null. The session needs a shared folder.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")).where("text is not null")
    kind = plain.schema["doc"].dataType.simpleString()
    digests = plain.select("doc", F.md5("text").alias("digest"))
    copies = (digests.groupBy("digest").agg(F.min("doc").alias("first_doc"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first_doc"))
    copied = written(spark, digests.join(broadcast_if_small(written(spark, copies)), "digest")
                     .where("doc != first_doc").select("doc", "first_doc"))
    distinct = plain.join(broadcast_if_small(copied.select("doc")), "doc", "left_anti")

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The range of an exact copy, from its first word to its last."""
        for batch in by_size(batches, "text"):
            texts = batch.column("text").to_pylist()
            sizes = [len(t.encode().split()) for t in texts]
            rows = [i for i, n in enumerate(sizes) if n >= min_words]
            yield ranges(batch, rows, [(len(texts[i]) - len(texts[i].lstrip(SPACE)), len(texts[i].rstrip(SPACE)), sizes[i],
                                        1.0, 0) for i in rows])

    def ranges(batch: pa.RecordBatch, rows: list[int], found: list[tuple]) -> pa.RecordBatch:
        at, columns = pa.array(rows, pa.int64()), [*zip(*found)] or [()] * 5
        return pa.RecordBatch.from_arrays(
            [batch.column("doc").take(at), *(pa.array(c, pa.int32()) for c in columns[:3]),
             batch.column("first_doc").take(at), pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.int32())],
            names=["doc", "start", "end", "n_words", "first_doc", "similarity", "word"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        last_first, other = None, np.empty(0, np.uint64)
        for batch in by_size(batches, "text"):
            rows, out = [], []
            for i, row in enumerate(batch.to_pylist()):
                raw = row["text"].encode()
                if last_first is None or row["first_doc"] != last_first:  # rows come grouped by it
                    last_first, other = row["first_doc"], word_hashes(row["first_text"].encode().lower().split(), known)
                found = matched_ranges(word_hashes(raw.lower().split(), known), other, row["anchors"], min_words,
                                       min_similarity)
                spots = [m.span() for m in WORD.finditer(raw)] if found else []
                for a, b, similarity in found:
                    start = len(raw[:spots[a][0]].decode())
                    rows.append(i)
                    out.append((start, start + len(raw[spots[a][0]:spots[b - 1][1]].decode()), b - a, similarity, a))
            yield ranges(batch, rows, out)

    columns = f"doc {kind}, start int, end int, n_words int, first_doc {kind}, similarity double, word int"

    def compared(windows: DataFrame) -> DataFrame:
        """The ranges that documents share with earlier ones, given pairs of windows."""
        pairs = written(spark, windows.groupBy("doc", "first_doc").agg(F.collect_set(F.struct(
            F.col("place").alias("anchor"), F.col("first_place").alias("first_anchor"))).alias("anchors")))
        involved = pairs.select("doc").union(pairs.select("first_doc")).distinct()
        texts = plain.join(broadcast_if_small(involved), "doc", "left_semi")
        both = (pairs.join(texts, "doc")
                .join(texts.select(F.col("doc").alias("first_doc"), F.col("text").alias("first_text")), "first_doc")
                .select("doc", "first_doc", "anchors", "text", "first_text"))
        return written(spark, both.mapInArrow(verify, columns))

    stretch = words_in_common(min_words, min_similarity)
    repeated = with_first_place(spark, written(spark, window_rows(distinct, stretch)))
    near = compared(repeated.where("doc != first_doc"))
    settled = near.groupBy("doc").agg(F.collect_list(F.struct("word", "n_words")).alias("found"))
    is_settled = F.exists("found", lambda m: (m["word"] <= F.col("place")) & (
        F.col("place") + run_size(stretch) <= m["word"] + m["n_words"]))
    marked = written(spark, repeated.join(settled, "doc", "left").select(
        "signature", "doc", "place", ((F.col("doc") != F.col("first_doc")) & ~F.coalesce(is_settled, F.lit(False))).alias("open")))
    to_compare = marked.join(marked.groupBy("signature").agg(F.count("*").alias("n"), F.max("open").alias("open"))
                             .where("open and n > 2"), "signature", "left_semi")  # two were compared
    around = plain.join(to_compare.groupBy("doc").agg(F.collect_list(F.struct("signature", "place", "open")).alias("windows")), "doc")
    pairs = pairs_alike(written(spark, surroundings(around, min_words, stretch)))
    later = compared(pairs)
    same = plain.join(broadcast_if_small(copied), "doc").select("doc", "first_doc", "text").mapInArrow(whole, columns)
    return near.unionByName(later).unionByName(same).drop("word").withColumnRenamed("doc", key)


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
                              min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut out but in the first document that has it.

    Documents of which nothing but white space is left are dropped, unless they had no more to begin with.
    """
    cuts = (repeated_passages(docs, key, text, min_words, min_similarity).groupBy(key)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts to make")))
    # Walks over the sorted cuts: text kept so far, and the position up to which it is settled.
    body = F.col(text)
    piece = lambda start, end: F.substring(body, start + 1, F.greatest(end - start, F.lit(0)))
    walked = F.aggregate(
        "cuts to make", F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        lambda done, cut: F.struct(F.concat(done["kept"], piece(done["at"], cut["start"])).alias("kept"),
                                   F.greatest(done["at"], cut["end"]).alias("at")),
        lambda done: F.concat(done["kept"], piece(done["at"], F.length(body))))
    return (docs.join(cuts, key, "left")
            .withColumn(text, F.when(F.col("cuts to make").isNull(), body).otherwise(walked))
            .where(F.col("cuts to make").isNull() | F.col(text).rlike(r"\S")).select(*docs.columns))
