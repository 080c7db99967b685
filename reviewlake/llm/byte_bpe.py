"""Byte-level BPE encoding and decoding of whole texts with a given rank file.

Texts are first cut where the usual split pattern cuts them::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regular expression. Every code point gets a class, every class is a transition function
of a small automaton, and since functions compose associatively, the state at every position comes
from one prefix scan over all texts of a batch. Each slice is then merged pair by pair, lowest rank
first; merged slices are remembered. Token offsets stay with the ids, and decoding copies each
token's bytes to its offset.

Defined results: a null or empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewlake.llm.batches import add_columns

CACHED_SLICES = 400_000
# Classes of code points. An apostrophe that may start a contraction is told from others by what
# follows it, white space by whether text follows it directly.
LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, LAST_SPACE, LAST_WHITE, BREAK, UNKNOWN = range(10)
# States: in a run of letters, numbers or others; after a space that the next run takes in; after a
# finished slice; one or two letters before the end of a contraction; in white space.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, FRESH, ONE_LEFT, TWO_LEFT, IN_WHITE = range(8)


def step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a slice starts with this code point."""
    if kind == BREAK:
        return FRESH, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in (LETTER, NUMBER, OTHER):
        return kind, state not in (kind, AFTER_SPACE)
    if kind == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (AFTER_SPACE if kind == LAST_SPACE else FRESH), True


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the transition functions: ``result[f, state]``, ``then[f, g]`` (f, then g), and
    ``starts[state, kind]``. The first functions are those of the classes, the last is the identity."""
    functions = [tuple(step(s, kind)[0] for s in range(8)) for kind in range(BREAK + 1)]
    number = {}
    for f in [*functions, tuple(range(8))]:
        number.setdefault(f, len(number))
    kinds = [number[f] for f in functions]
    every = list(number)
    for f in every:  # grows while it runs
        for g in functions:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(number)
                every.append(both)
    then = np.array([[number[tuple(g[s] for s in f)] for g in every] for f in every], np.uint16)
    starts = np.array([[step(s, kind)[1] for kind in range(BREAK + 1)] for s in range(8)])
    return np.array(every, np.uint8), then, starts, np.array(kinds, np.uint16), number[tuple(range(8))]


def scan(functions: np.ndarray, then: np.ndarray, identity: int) -> np.ndarray:
    """Compositions of all prefixes. Rows of a square are scanned side by side, then their totals."""
    n = len(functions)
    if n < 2:
        return functions
    width = int(np.ceil(np.sqrt(n)))
    square = np.full(width * -(-n // width), identity, functions.dtype)
    square[:n] = functions
    columns = np.ascontiguousarray(square.reshape(-1, width).T)
    flat, size = then.ravel(), np.uint32(len(then))
    for i in range(1, width):
        columns[i] = flat[columns[i - 1] * size + columns[i]]
    before = np.concatenate([[identity], scan(columns[-1], then, identity)[:-1]]) if columns.shape[1] > 1 else [identity]
    return flat[np.asarray(before, np.uint32) * size + columns].T.ravel()[:n]


class Boundaries:
    """Finds where slices start in many texts at once."""

    def __init__(self):
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def _classify(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        for point in np.unique(points[kinds == UNKNOWN]).tolist():
            letter = chr(point)
            group = unicodedata.category(letter)[0]
            white = letter.isspace() and not 0x1C <= point <= 0x1F
            self.kinds[point] = WHITE if white else {"L": LETTER, "N": NUMBER}.get(group, OTHER)
        return self.kinds[points]

    def starts(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """All texts joined, each followed by one separator; the slices' starts in it; the texts' starts."""
        joined = "\0".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self._classify(points)
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        kinds[begins[1:] - 1] = BREAK
        after = np.concatenate([points[1:], [0, 0]])
        one, two = after[:-1], after[1:]
        is_any = lambda values, letters: np.isin(values, [ord(x) for x in letters])
        quotes = np.flatnonzero(points == ord("'"))
        first, second = one[quotes], two[quotes]
        kinds[quotes[((first == ord("r")) | (first == ord("v"))) & (second == ord("e"))
                     | (first == ord("l")) & (second == ord("l"))]] = LONG
        kinds[quotes[is_any(first, "stmd")]] = SHORT
        last = (kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & (kinds[1:] != BREAK)
        kinds[:-1][last] = np.where(points[:-1][last] == 0x20, LAST_SPACE, LAST_WHITE)
        result, then, starts, of_kind, identity = automaton()
        states = result[scan(of_kind[kinds], then, identity), FRESH]
        return joined, np.flatnonzero(starts[np.concatenate([[FRESH], states[:-1]]), kinds]), begins


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: the neighbours whose union has the lowest rank merge first, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends, lefts = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, end = heapq.heappop(queue)
        middle = ends[i]
        if not middle or middle >= n or ends[middle] != end:
            continue  # one of the two has merged with another since
        ends[i], ends[middle] = end, 0
        if end < n:
            lefts[end] = i
            if (r := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(queue, (r, i, ends[end]))
        if (left := lefts[i]) >= 0 and (r := ranks.get(piece[left:end])) is not None:
            heapq.heappush(queue, (r, left, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return ids


class ByteBpe:
    """Encodes and decodes batches of texts; one per task. ``rank_file`` is the file's content."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) }
        tokens = sorted(self.ranks, key=self.ranks.get)
        if [self.ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError("ranks must count up from 0")
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.boundaries = Boundaries()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > CACHED_SLICES:
            self.known.clear()
        joined, starts, begins = self.boundaries.starts([t or "" for t in texts])
        cuts = starts.tolist()
        places = np.searchsorted(starts, begins).tolist()
        known, out = self.known, []
        for first, last in zip(places, places[1:]):
            # The last slice of a text is its separator.
            pieces = [joined[a:b] for a, b in zip(cuts[first:last - 1], cuts[first + 1:last])]
            for piece in set(pieces).difference(known):
                known[piece] = np.array(merged(piece.encode(), self.ranks), np.int32).tobytes()
            out.append(np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32))
        return out

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token's bytes start in the text's UTF-8."""
        sizes = self.sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        source = np.repeat(self.places[ids] - offsets, sizes)
        return self.letters[source + np.arange(len(source))].tobytes()


def encode_and_decode(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``offsets`` (each token's first byte in the text) and ``decoded`` (the bytes that
    the ids stand for). ``rank_path`` is read on the driver."""
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def start():
        bpe = ByteBpe(rank_file)

        def compute(texts):
            ids = bpe.encode(texts)
            offsets = [bpe.offsets(x) for x in ids]
            ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32))
            lists = lambda arrays: pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays).astype(np.int32)))
            return {"ids": lists(ids), "offsets": lists(offsets),
                    "decoded": pa.array([bpe.decode(x, o) for x, o in zip(ids, offsets)], pa.binary())}

        return compute

    numbers = T.ArrayType(T.IntegerType())
    return add_columns(docs, text, T.StructType([T.StructField("ids", numbers), T.StructField("offsets", numbers),
                                                 T.StructField("decoded", T.BinaryType())]), start)
