"""Packing tokenised documents into training sequences of one fixed length.

Every task packs the documents it reads, in blocks of bounded size, so nothing is shuffled. Within a
block, whole documents are combined first: all combinations of up to three lengths that nearly fill a
sequence are enumerated, and non-negative least squares finds how often to use each so that the block's
length histogram is used up. The counts are rounded down. What is left, and the gaps of a few tokens
in the combined sequences, is filled greedily by cutting documents. Only a task's last, unfinished
sequence remains; it is cut into sequences of powers of two, which need no padding either.

Defined results: a null or empty text is a document of only the end token.
"""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm.batches import by_size

BINS = 32
CACHED_WORDS = 400_000
# White space by str.split() but not by the tokenizer.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# How the tokenizer cuts a lower-case word before it merges pairs.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Token ids of whole texts by a tokenizer that treats words apart.

    As a dictionary it holds the ids of words met before, as unsigned little-endian 32-bit numbers.
    ``spec`` is the tokenizer's JSON. Words of Latin letters go to its merge model directly; all
    others, whose normal form may differ, go through the whole tokenizer.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.letters = {chr(b): c for b, c in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if max(word) < "İ":
            found = b"".join([self.pieces.get(piece) or self._merge(piece) for piece in PIECE.findall(word.lower())])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def _merge(self, piece: str) -> bytes:
        """Ids of one piece; the same word in capitals or before a comma shares them."""
        shown = piece if piece.isascii() and piece.isprintable() else "".join(
            [self.letters[c] for c in piece.encode().decode("latin-1")])
        ids = [t.id for t in self.model.tokenize(shown)]
        self.pieces[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, text: str | None) -> bytes:
        """The ids as unsigned little-endian 32-bit numbers."""
        if not text:
            return b""
        if SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def shared_encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share the words met."""
    return WordEncoder(spec)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, sweeps: int = 200, tolerance: float = 1e-3) -> np.ndarray:
    """The x >= 0 with the smallest ``|a x - b|``, by minimising over one coordinate after another."""
    gram, pull, x = a.T @ a, a.T @ b, np.zeros(a.shape[1])
    for _ in range(sweeps):
        before = x.copy()
        for i in range(len(x)):
            x[i] = max(0.0, x[i] + (pull[i] - gram[i] @ x) / gram[i, i])
        if np.abs(x - before).max() < tolerance:
            break
    return x


def fillings(bins: int = BINS) -> np.ndarray:
    """Columns: how many items of each bin a combination of up to three takes; all but fill a sequence."""
    found = [c for n in (1, 2, 3) for c in combinations_with_replacement(range(1, bins + 1), n)
             if bins - 1 <= sum(c) <= bins]
    table = np.zeros((bins, len(found)))
    for column, combination in enumerate(found):
        for b in combination:
            table[b - 1, column] += 1
    return table


def pack(lengths: list[int], size: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Sequences of exactly ``size`` tokens, and what is left over: less than one more.

    Each piece is (item, start, length); the pieces of an item cover it once.
    """
    full = [[(i, at, size)] for i, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    rests = [(i, n - n % size, n % size) for i, n in enumerate(lengths) if n % size]
    by_bin: list[list[tuple[int, int, int]]] = [[] for _ in range(BINS)]
    for piece in rests:
        by_bin[-(-piece[2] * BINS // size) - 1].append(piece)
    combinations = fillings()
    counts = nonnegative_least_squares(combinations, np.array([len(b) for b in by_bin], float), tolerance=0.1)
    combined = []
    for column in np.argsort(-counts, kind="stable"):
        takes = combinations[:, column].astype(int)
        needed = np.flatnonzero(takes)
        for _ in range(int(counts[column])):
            if any(len(by_bin[b]) < takes[b] for b in needed):
                break
            combined.append([by_bin[b].pop() for b in needed for _ in range(takes[b])])
    loose = deque(piece for b in reversed(by_bin) for piece in b)
    open_sequences = deque(combined)
    while open_sequences or loose:
        sequence = open_sequences.popleft() if open_sequences else []
        gap = size - sum(p[2] for p in sequence)
        while gap:
            if not loose:
                if not open_sequences:
                    return full, sequence
                loose.extend(open_sequences.pop())  # a combination is taken apart to fill the others
            item, start, n = loose.popleft()
            sequence.append((item, start, min(n, gap)))
            if n > gap:
                loose.appendleft((item, start + gap, n - gap))
            gap -= min(n, gap)
        full.append(sequence)
    return full, []


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """An unfinished sequence cut into sequences whose lengths are falling powers of two."""
    left, out = deque(pieces), []
    total = sum(p[2] for p in pieces)
    while total:
        gap = 1 << total.bit_length() - 1
        total -= gap
        out.append([])
        while gap:
            item, start, n = left.popleft()
            out[-1].append((item, start, min(n, gap)))
            if n > gap:
                left.appendleft((item, start + gap, n - gap))
            gap -= min(n, gap)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of tokenised documents, packed into sequences of ``size`` tokens.

    Columns: ``key``; ``start``, the ids of the document before the piece; ``length``; ``ids``, the piece's
    ids as unsigned little-endian 32-bit numbers; ``doc_tokens``, the document's ids with ``end_id``;
    ``sequence_id`` and ``offset``, the place in the sequence. ``tokenizer_path`` is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec)
        number = TaskContext.get().partitionId() << 40
        carried: list[tuple] = []  # of the last sequence: document, its tokens, start, ids

        def rows(sequences, items):
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for item, start, n in sequence:
                    doc, tokens, before, ids = items[item]
                    out.append((doc, before + start, n, ids[4 * start:4 * (start + n)], tokens, number, offset))
                    offset += n
                number += 1
            names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = [*zip(*out)] or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(columns[0], doc_type), *map(pa.array, columns[1:3]),
                                               pa.array(columns[3], pa.binary()), *map(pa.array, columns[4:])],
                                              names=names)

        for batch in by_size(batches, "text"):
            doc_type = batch.schema.field("doc").type
            items = carried
            for doc, value in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.ids(value) + end
                items.append((doc, len(ids) // 4, 0, ids))
            sequences, rest = pack([len(ids) // 4 for *_, ids in items], size)
            if sequences:
                yield rows(sequences, items)
            carried = [(items[i][0], items[i][1], items[i][2] + start, items[i][3][4 * start:4 * (start + n)])
                       for i, start, n in rest]
        if carried:
            yield rows(powers_of_two([(i, 0, len(ids) // 4) for i, (*_, ids) in enumerate(carried)]), carried)

    return source.mapInArrow(run, f"doc {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("doc", key)
