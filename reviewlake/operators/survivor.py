"""Keep one row per key, chosen by a total order over its columns.

The choice is a grouped ``min`` over a struct whose leading fields encode the
order. Unlike a window over each key, the grouped form aggregates partially on
the map side, so a key that holds a large share of all rows is reduced inside
every input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(c: Column | str) -> Column:
    """Order component: ascending, NULLs after every value."""
    c = _col(c)
    return F.struct(c.isNull().alias("null"), c.alias("value"))


def desc_nulls_last(c: Column | str, kind: str) -> Column:
    """Order component: descending, NULLs last. ``kind`` is ``date`` or ``number``."""
    c = _col(c)
    if kind == "date":
        negated = -F.unix_date(c)
    elif kind == "number":
        negated = -c
    else:
        raise ValueError(f"descending order is supported for dates and numbers, not {kind}")
    return F.struct(c.isNull().alias("null"), negated.alias("value"))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 columns: Sequence[str], where: Column | None = None,
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` from the row first under ``order``.

    ``order`` lists column names (ascending, NULLs last) or components built
    with :func:`asc_nulls_last` and :func:`desc_nulls_last`. A column named in
    ``order`` is read back from the order itself, so no value is carried
    twice through the shuffle. Rows that tie on every component must agree on
    ``columns`` for the result to be deterministic, so make the order total.

    With ``where``, only matching rows compete and a key without one gets
    NULL columns; ``extra`` aggregates are computed over all rows of the key
    in the same pass and returned after the columns.
    """
    parts, covered = [], {}
    for i, o in enumerate(order):
        if isinstance(o, str):
            covered[o] = f"o{i}"
            parts.append(asc_nulls_last(o).alias(f"o{i}"))
        else:
            parts.append(o.alias(f"o{i}"))
    carried = [c for c in columns if c not in covered]
    best = F.struct(F.struct(*parts).alias("rank"),
                    F.struct(*[F.col(c).alias(c) for c in carried]).alias("row"))
    if where is not None:
        best = F.when(where, best)
    picked = df.groupBy(*keys).agg(F.min(best).alias("best"), *extra)
    out = []
    for c in columns:
        source = f"best.rank.{covered[c]}.value" if c in covered else f"best.row.{c}"
        out.append(F.col(source).alias(c))
    extra_names = [c for c in picked.columns if c not in (*keys, "best")]
    return picked.select(*keys, *out, *extra_names)
