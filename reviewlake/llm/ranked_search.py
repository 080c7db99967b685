"""Ranked keyword search over whole texts by reading impact-sorted lists (NRA, "no random access").

A document's score for a search text adds up one impact for each term that both hold. Impacts follow
BM25 in whole numbers, so equal documents score equally wherever they are stored:

* weight of a term: ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
* length of a document: ``m = 10 + (90 * n * N) div L``,
* impact: ``weight * ((10^9 * tf) div (1000 * tf + 8 * m))``.

``N`` counts the documents with any term, ``L`` their terms, ``n`` the terms of one document, ``df`` the
documents that hold the term and ``tf`` how often this one does.

Documents are indexed in shards of bounded size. In each shard, every term of a search text has a list of
documents, highest impact first. The lists are read side by side, deeper each time. What was read so far is
a lower bound of a document's score; the last impact read of each list it was not met in bounds the rest.
Reading goes on until no other document can enter the best ``k`` or tie with them and their scores are
complete. The shards' best are then ranked together. Only counts of the searched terms leave the tasks.

Defined results: terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower
case. Null and term-free texts match nothing. Search rows with the same id, a null id included, are one
search for the terms of all of them. Equal scores are ranked by document id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.llm.batches import by_size

# Search texts answered with one pass over the documents; more are taken in blocks.
BLOCK_SEARCHES = 5000
SHARD_DOCUMENTS = 1 << 16
SHARD_POSTINGS = 1 << 23
FIRST_DEPTH = 256
# Bytes that end a term become spaces, capitals become small letters.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row per batch of documents: their ids and lengths in terms, and (document, term, count) of the
    terms in ``numbers``. Documents without terms are left out."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            found, lengths = [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                lengths.append(len(words))
                found.append(np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)))
            lengths = np.array(lengths, np.int64)
            kept = np.flatnonzero(lengths)
            flat = np.concatenate(found)
            doc = np.repeat(np.arange(len(kept)), lengths[kept])[flat >= 0]
            pairs, counts = np.unique(doc * len(numbers) + flat[flat >= 0], return_counts=True)
            columns = [batch.column("id").take(pa.array(kept)), pa.array(lengths[kept]),
                       pa.array((pairs // max(1, len(numbers))).astype(np.int32)),
                       pa.array((pairs % max(1, len(numbers))).astype(np.int32)), pa.array(counts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                names=["ids", "lengths", "doc", "term", "count"])

    return docs.mapInArrow(run, f"ids array<{kind}>, lengths array<long>, doc array<int>, term array<int>, count array<int>")


def corpus_counts(index: DataFrame, n: int) -> tuple[int, int, np.ndarray]:
    """Documents, their terms in all, and the documents that hold each of the ``n`` searched terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 2, np.int64)
        for batch in batches:
            total[:n] += np.bincount(batch.column("term").flatten().to_numpy(), minlength=n)
            lengths = batch.column("lengths").flatten().to_numpy()
            total[n:] += len(lengths), lengths.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    # At most one row per searched term, and two more.
    rows = index.select("term", "lengths").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(n + 2, np.int64)
    for row in rows:
        total[row["term"]] = row["n"]
    return int(total[n]), int(total[n + 1]), total[:n]


def best_by_lists(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int,
                  first_depth: int = FIRST_DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over all lists, ties to the smaller number, and their sums.

    Each list holds documents, numbered below ``documents``, and their impacts in falling order, all above 0.
    Lists are read from the start only and no document is looked up in them.
    """
    lower = np.zeros(documents, np.int64)
    read, depth = 0, first_depth
    while True:
        met_bounds, bound = np.zeros(documents, np.int64), 0
        for docs, impacts in lists:
            lower[docs[read:depth]] += impacts[read:depth]
            if len(docs) > depth:  # what is still unread is at most as high as what was read last
                last = int(impacts[depth - 1])
                bound += last
                met_bounds[docs[:depth]] += last
        met = np.flatnonzero(lower)
        least = int(np.partition(lower[met], len(met) - k)[len(met) - k]) if len(met) >= k else 0
        rest = bound - met_bounds[met]
        open_ = lower[met] + rest >= least
        if not bound or (bound < least and not rest[open_].any()):
            found = met[open_]
            best = found[np.lexsort((found, -lower[found]))][:k]
            return best, lower[best]
        read, depth = depth, depth * 4


def search_shard(shard: list[dict], searches: list[np.ndarray], weights: np.ndarray, documents: int, words: int,
                 k: int) -> tuple[list[int], list, list[int]]:
    """Numbers of the searches, document ids and scores of each search's best in one shard."""
    starts = np.cumsum([0, *(len(part["ids"]) for part in shard)])
    ids = np.concatenate([part["ids"] for part in shard])
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(order), np.int64)  # documents are numbered in the order of their ids
    place[order] = np.arange(len(order))
    doc = np.concatenate([part["doc"] + start for part, start in zip(shard, starts)])
    term, count = (np.concatenate([part[name] for part in shard]).astype(np.int64) for name in ("term", "count"))
    length = 10 + 90 * np.concatenate([part["lengths"] for part in shard]) * documents // words
    impact = weights[term] * (10**9 * count // (1000 * count + 8 * length[doc]))
    held = np.flatnonzero(impact)
    held = held[np.lexsort((-impact[held], term[held]))]
    term, doc, impact = term[held], place[doc[held]].astype(np.int32), impact[held]
    ends = np.searchsorted(term, np.arange(len(weights) + 1))
    out: tuple[list[int], list, list[int]] = [], [], []
    for number, asked in enumerate(searches):
        lists = [(doc[ends[t]:ends[t + 1]], impact[ends[t]:ends[t + 1]]) for t in asked if ends[t] < ends[t + 1]]
        if lists:
            best, scores = best_by_lists(lists, len(ids), k)
            out[0].extend([number] * len(best))
            out[1].extend(ids[order[best]].tolist())
            out[2].extend(scores.tolist())
    return out


def answered(docs: DataFrame, asked: list[Row], k: int, item_kind: str) -> DataFrame:
    """The best documents for one block of searches, given as rows of ``item`` and ``texts``."""
    numbers: dict[bytes, int] = {}
    searches = [np.array(sorted({numbers.setdefault(t, len(numbers)) for text in row["texts"] for t in terms(text)}), np.int64)
                for row in asked]
    index = postings(docs, numbers).checkpoint()
    documents, words, held = corpus_counts(index, len(numbers))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[dict] = []

        def found() -> pa.RecordBatch:
            columns = search_shard(shard, searches, weights, documents, words, k)
            shard.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], id_type),
                                               pa.array(columns[2], pa.int64())], names=["search", "doc", "score"])

        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for i in range(batch.num_rows):
                part = {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}
                if shard and (sum(len(p["ids"]) for p in [*shard, part]) > SHARD_DOCUMENTS
                              or sum(len(p["doc"]) for p in [*shard, part]) > SHARD_POSTINGS):
                    yield found()
                if len(part["ids"]):
                    shard.append(part)
        if shard:
            yield found()

    best = index.mapInArrow(run, f"search int, doc {kind}, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, row["item"]) for i, row in enumerate(asked)], f"search int, item {item_kind}")
    return ranked.join(F.broadcast(names), "search").select("item", "rank", "doc", "score")


def search_documents(docs: DataFrame, searches: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                     search_key: str = "item_id", search_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``searches``; fewer if fewer match.

    Columns: ``search_key``, ``rank`` (from 1), ``key`` and ``score``. ``key`` must not be null. Documents are
    read once for every ``BLOCK_SEARCHES`` searches. The session needs a checkpoint folder.
    """
    plain = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    asked = (searches.groupBy(F.col(search_key).alias("item"))
             .agg(F.collect_set(F.col(search_text).cast("string")).alias("texts")))
    kind = asked.schema["item"].dataType.simpleString()
    blocks = max(1, -(-asked.count() // BLOCK_SEARCHES))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        part = answered(plain, rows, k, kind)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias(search_key), "rank", F.col("doc").alias(key), "score")
