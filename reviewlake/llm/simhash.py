"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per position, set if more than half of its word-shingle hashes
have it set. Two documents are linked if their fingerprints differ in few bits, and a group is
everything reachable over links.

The search never compares all documents. Fingerprints are cut into segments of two bits and each
segment is replaced by its number of set bits (which fits the same two bits). The Manhattan distance of two such count vectors never exceeds
the number of differing bits, so a range join on the grid of count vectors finds every link: each
fingerprint goes to its own cell and to all cells one step away, and two vectors at distance two or
less always share a cell. Only fingerprints in one cell are compared bit by bit. Equal fingerprints
are one row throughout, so thousands of copies cost no more than one document.

Defined results: a null, empty or blank text has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.batches import add_columns
from reviewlake.operators.components import connected_components

SEED = 42
# Two cells one step from a shared cell are at most two steps apart.
MAX_BITS = 2
SMALL_CELL = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text. Upper-case A-Z count as lower case."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(n)),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (a long that holds the 64 bits)."""
    def start():
        def compute(texts):
            bits = np.array([fingerprint(x, shingle_words) for x in texts], np.uint64)
            return {"fingerprint": pa.array(bits.view(np.int64))}

        return compute

    return add_columns(docs, text, T.StructType([T.StructField("fingerprint", T.LongType())]), start)


def in_grid_cells(fingerprints: DataFrame) -> DataFrame:
    """Each value of ``fingerprint`` once per grid cell that it goes to (column ``cell``)."""
    low = np.uint64(0x5555555555555555)
    steps = np.uint64(1) << np.arange(0, 64, 2, dtype=np.uint64)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy().view(np.uint64)
            own = (bits & low) + ((bits >> np.uint64(1)) & low)
            counts = own[:, None] // steps & np.uint64(3)
            owner, segment = np.nonzero(counts < 2)
            up = own[owner] + steps[segment]
            owners = [np.arange(len(bits)), owner]
            owner, segment = np.nonzero(counts > 0)
            cells = np.concatenate([own, up, own[owner] - steps[segment]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[np.concatenate([*owners, owner])].view(np.int64)), pa.array(cells.view(np.int64))],
                names=["fingerprint", "cell"])

    return fingerprints.select("fingerprint").mapInArrow(place, "fingerprint long, cell long")


def close_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the values reachable from each other over at most ``max_bits`` bits.

    Grows one group at a time from a frontier, so each value is linked once, not with all neighbours.
    """
    left, right = [], []
    rest = np.sort(values)
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            seed, frontier = frontier[0], frontier[1:]
            near = np.bitwise_count(rest ^ seed) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), seed))
                right.append(found)
                frontier = np.concatenate([frontier, found])
    none = np.empty(0, values.dtype)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a`` < ``b``) that connect all distinct fingerprints within ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    cells = (in_grid_cells(fingerprints).groupBy("cell").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            values = lists.flatten().to_numpy().view(np.uint64)
            sizes = lists.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            left, right = [], []
            for size in np.unique(sizes[sizes <= SMALL_CELL]):  # cells of one size at a time
                rows = values[starts[sizes == size][:, None] + np.arange(size)]
                i, j = np.triu_indices(size, 1)
                a, b = rows[:, i].ravel(), rows[:, j].ravel()
                near = np.bitwise_count(a ^ b) <= max_bits
                left.append(a[near])
                right.append(b[near])
            for k in np.flatnonzero(sizes > SMALL_CELL):
                a, b = close_pairs(values[starts[k]:starts[k] + sizes[k]], max_bits)
                left.append(a)
                right.append(b)
            a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return cells.mapInArrow(verify, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``, the smallest key of its group.

    ``key`` must be unique and not null. The session needs a checkpoint folder.
    """
    prints = add_fingerprints(docs.select(key, text), text, shingle_words).select(key, "fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    links = linked_fingerprints(classes.select("fingerprint"), max_bits)
    # From here on a fingerprint is named by its first document, so a component's smallest node is its id.
    edges = (links.join(classes.select(F.col("fingerprint").alias("a"), F.col("first").alias("x")), "a")
             .join(classes.select(F.col("fingerprint").alias("b"), F.col("first").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    labels = connected_components(edges)
    groups = (classes.join(labels, classes["first"] == labels["node"], "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest key stays."""
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_bits)
    return docs.join(groups.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti")
