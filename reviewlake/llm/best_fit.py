"""Packing whole documents into as few training sequences of one length as possible.

Only documents longer than a sequence are cut. Every task packs the documents it reads, in blocks of bounded
size, so nothing is shuffled. Within a block, pieces are counted by length, and the sums of one, two and three
available lengths are indexed. From the longest piece down, the gap that a piece leaves is looked up there, and
a combination that fills it exactly is used up. What finds no exact complement goes, longest first, where it
leaves the smallest gap. Sequences with a gap are taken apart again and their pieces compete in the next block,
so gaps remain only at the end of a task, or where the lengths allow no better.

Defined results: a null or empty text is a document of only the end token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.batches import Numbers, by_size
from reviewlake.llm.packing import byte_letters

# How the tokenizer cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer always cuts before a space that text follows directly, and mostly all spaces are such.
BEFORE_WORD, OTHER_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
CACHED_WORDS = 1_000_000
# Sequences' worth of pieces that wait for a better match in later blocks, at most.
WAITING = 1024


class ByteEncoder:
    """Token ids of whole texts by a byte-level tokenizer, given as its JSON. Words met before are remembered."""

    def __init__(self, spec: str):
        vocabulary = json.loads(spec)["model"]["vocab"]
        number = {letter: byte for byte, letter in byte_letters().items()}
        added = {token["content"] for token in json.loads(spec).get("added_tokens", [])}
        ranks = {bytes(map(number.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}
        self.encoding = tiktoken.Encoding("from json", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.forget()

    def forget(self) -> None:
        self.numbers, self.tokens = Numbers(), np.empty(0, np.uint32)
        self.ranges = np.empty((0, 2), np.int64)  # where each word's tokens start, and how many there are

    def learn(self, words: list[str]) -> None:
        """Encode new entries: words without the space before them or, after a space, the start of a text."""
        first = np.fromiter([w[:1] == " " for w in words], bool, len(words))
        inner = [w for w in words if w[:1] != " "]
        # One call for all words: each starts a token of its own.
        tokens = [np.array(self.encoding.encode_ordinary("".join([" " + w for w in inner])), np.uint32)]
        reached = np.cumsum([len(w.encode()) + 1 for w in inner])
        ends = np.searchsorted(np.cumsum(self.token_bytes[tokens[0]]), reached) + 1
        tokens += [np.array(self.encoding.encode_ordinary(w[1:]), np.uint32) for w in words if w[:1] == " "]
        lengths = np.empty(len(words), np.int64)
        lengths[~first], lengths[first] = np.diff(ends, prepend=0), list(map(len, tokens[1:]))
        starts = np.empty(len(words), np.int64)
        order = np.argsort(first, kind="stable")  # as the tokens lie
        starts[order] = len(self.tokens) + np.cumsum(lengths[order]) - lengths[order]
        self.ranges = np.concatenate([self.ranges, np.column_stack([starts, lengths])])
        self.tokens = np.concatenate([self.tokens, *tokens])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and how many each text has."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        words = [BEFORE_WORD.split(text) if OTHER_SPACE.search(text) else text.split(" ") for text in (t or "" for t in texts)]
        for parts in words:
            parts[0] = " " + parts[0]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if self.numbers.new:
            self.learn(self.numbers.new)
            self.numbers.new = []
        starts, lengths = self.ranges[at].T
        reached = np.cumsum(lengths)
        ids = self.tokens[np.repeat(starts - reached + lengths, lengths) + np.arange(lengths.sum())]
        return ids, np.diff(np.concatenate([[0], reached])[np.concatenate([[0], np.cumsum(sizes)])])


@lru_cache(maxsize=1)
def shared_encoder(spec: str) -> ByteEncoder:
    """One encoder per Python worker, so that its tasks share the words met."""
    return ByteEncoder(spec)


class ExactSums:
    """Which available lengths add up to a given sum, by one, two or three pieces.

    ``available`` counts the pieces of each length. ``pair[s]`` and ``triple[s]`` are the longest part of a
    combination with the sum s, 0 if there is none. Entries outlive the pieces they were made of, so each
    is checked when it is used and looked for again if it no longer holds.
    """

    REFRESHED_AFTER = 256

    def __init__(self, available: np.ndarray):
        self.available = available
        self.refresh()

    def refresh(self) -> None:
        self.used, size = 0, len(self.available)
        self.pair, self.triple = np.zeros(size, np.int64), np.zeros(size, np.int64)
        lengths = np.flatnonzero(self.available)
        for x in lengths:
            sums = x + lengths[lengths < x + (self.available[x] > 1)]
            self.pair[sums[sums < size]] = x
        sums = np.flatnonzero(self.pair)
        for x in lengths:
            with_x = x + sums[self.pair[sums] <= x]
            self.triple[with_x[with_x < size]] = x

    def take(self, parts: list[int]) -> list[int]:
        for n in parts:
            self.available[n] -= 1
        self.used += 1
        return parts

    def two(self, gap: int) -> list[int] | None:
        x, free = int(self.pair[gap]), self.available
        if x and not (free[x] and free[gap - x] > (2 * x == gap)):
            both = (free[1:gap] > 0) & (free[gap - 1:0:-1] > 0)
            if gap % 2 == 0 and free[gap // 2] < 2:
                both[gap // 2 - 1] = False
            x = self.pair[gap] = int(both.nonzero()[0].max(initial=-1)) + 1
        return [int(x), int(gap - x)] if x else None

    def filling(self, gap: int) -> list[int] | None:
        """Available lengths that add up to ``gap``, now taken; None if none are found."""
        if self.available[gap]:
            return self.take([gap])
        if parts := self.two(gap):
            return self.take(parts)
        for _ in range(2):
            x = int(self.triple[gap])
            if not x:
                return None
            if self.available[x]:
                self.available[x] -= 1
                parts = self.two(gap - x)
                self.available[x] += 1
                if parts:
                    return self.take([x, *parts])
            if self.used < self.REFRESHED_AFTER:
                return None
            self.refresh()
        return None


def combined(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences of lengths, each of at most ``size`` in all, that use every length given once."""
    available = np.bincount(np.array(lengths, np.int64), minlength=size + 1)
    sums, full, left = ExactSums(available), [[size]] * int(available[size]), []
    available[size] = 0
    for n in range(size - 1, 0, -1):
        while available[n]:
            available[n] -= 1
            # Below a quarter, not even four pieces of this length fill a sequence.
            parts = sums.filling(size - n) if 4 * n >= size else None
            if parts:
                full.append([n, *parts])
            else:
                left.append(n)
    open_: list[list[list[int]]] = [[] for _ in range(size + 1)]  # sequences by their gap
    gaps = 0  # bit g is set if a sequence has the gap g
    for n in left:
        fitting = gaps >> n
        gap = n + (fitting & -fitting).bit_length() - 1 if fitting else size
        sequence = open_[gap].pop() if fitting else []
        if fitting and not open_[gap]:
            gaps ^= 1 << gap
        sequence.append(n)
        if gap > n:
            open_[gap - n].append(sequence)
            gaps |= 1 << gap - n
        else:
            full.append(sequence)
    return full + [sequence for sequences in open_ for sequence in sequences]


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                         size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of tokenised documents, packed into sequences of at most ``size`` tokens.

    Documents of up to ``size`` tokens stay whole; longer ones are cut so that all pieces but the first have
    ``size`` tokens. Columns: ``key``; ``piece``, from 0; ``start``, the ids of the document before the piece;
    ``length``; ``ids``, the piece's ids as unsigned little-endian 32-bit numbers; ``sequence_id`` and
    ``offset``, the place in the sequence. ``tokenizer_path`` is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    source = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    names = ["doc", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec)
        number = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # pieces without a full sequence: document, piece, start, ids

        def placed(pieces: list[tuple], last: bool) -> pa.RecordBatch:
            """All sequences, or those that are full or have no place among the waiting."""
            nonlocal number, waiting
            by_length: list[list[tuple]] = [[] for _ in range(size + 1)]
            for piece in pieces:
                by_length[len(piece[3]) // 4].append(piece)
            out, waiting, kept = [], [], 0
            for sequence in reversed(combined([len(p[3]) // 4 for p in pieces], size)):  # widest gaps first
                if not last and sum(sequence) < size and kept < WAITING:
                    waiting.extend(by_length[n].pop() for n in sequence)
                    kept += 1
                    continue
                offset = 0
                for n in sequence:
                    doc, piece, start, ids = by_length[n].pop()
                    out.append((doc, piece, start, n, ids, number, offset))
                    offset += n
                number += 1
            columns = [*zip(*out)] or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

        for batch in by_size(batches, "text"):
            kinds = [batch.schema.field("doc").type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            ids, lengths = encoder.encode(batch.column("text").to_pylist())
            ids, at = ids.astype("<u4").tobytes(), 0
            pieces = waiting
            for doc, n in zip(batch.column("doc").to_pylist(), lengths.tolist()):
                own = ids[4 * at:4 * (at + n)] + end_id.to_bytes(4, "little")
                at, n = at + n, n + 1
                cuts = [0, *range(n % size or size, n + 1, size)]
                pieces.extend((doc, i, a, own[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
            yield placed(pieces, last=False)
        if waiting:
            yield placed(waiting, last=True)

    return source.mapInArrow(run, f"doc {source.schema['doc'].dataType.simpleString()}, piece int, start long, length long, "
                                  "ids binary, sequence_id long, offset long").withColumnRenamed("doc", key)
