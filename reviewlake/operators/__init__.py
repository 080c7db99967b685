"""Reusable DataFrame operators that Spark has no single built-in for."""

from reviewlake.operators.keys import dense_keys
from reviewlake.operators.survivor import asc_nulls_last, desc_nulls_last, pick_per_key
from reviewlake.operators.expand import expand_counts

__all__ = ["asc_nulls_last", "desc_nulls_last", "dense_keys", "expand_counts", "pick_per_key"]
