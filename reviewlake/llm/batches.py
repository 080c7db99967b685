"""Running a Python function over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BATCH_BYTES = 4 << 20


class Numbers(dict):
    """Numbers words in the order in which they are first asked for; ``new`` lists those since it was emptied."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word: str | bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


def by_size(batches: Iterable[pa.RecordBatch], column: str,
            max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of ``column``.

    A longer value still stays whole, in a batch with few other rows. Memory per step then follows
    the batch size and the longest value, not the number of rows Spark sends at once.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def add_columns(docs: DataFrame, text: str, added: T.StructType,
                start: Callable[[], Callable[[list], dict[str, pa.Array]]]) -> DataFrame:
    """``docs`` with the columns that a Python function derives from the column ``text``.

    ``start`` runs once per task and returns the function; that one takes a list of texts (None for
    null) and returns an Arrow array for each added column. A column of ``docs`` with the name of an
    added one is replaced; all others pass through unchanged.
    """
    names = {f.name.lower() for f in added.fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]
    passed = [f.name for f in kept]
    columns, read = [docs[f"`{c}`"] for c in passed], text
    if text not in passed or docs.schema[text].dataType != T.StringType():  # otherwise it is sent only once
        read = "text to read"
        columns.append(docs[f"`{text}`"].cast("string").alias(read))
    source = docs.select(*columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in by_size(batches, read):
            new = compute(batch.column(read).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in passed), *(new[f.name] for f in added.fields)],
                names=[*passed, *(f.name for f in added.fields)])

    return source.mapInArrow(run, T.StructType([*kept, *added.fields]))
