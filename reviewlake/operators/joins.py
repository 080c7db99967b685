"""Join helpers for dimension look-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is checked, not assumed, so a dimension that grows with the
    data falls back to a shuffled join (which adaptive execution may still
    turn into a broadcast from runtime sizes).
    """
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim
