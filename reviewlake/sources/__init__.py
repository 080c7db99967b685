"""Reading and writing: raw TSV files, Parquet tables, catalog and warehouse tables."""

from reviewlake.sources.parquet import read_parquet, read_table, write_parquet
from reviewlake.sources.tsv import read_raw_tsv

__all__ = ["read_parquet", "read_raw_tsv", "read_table", "write_parquet"]
