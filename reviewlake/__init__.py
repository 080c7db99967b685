"""Spark-native curation, star-schema and reporting jobs for product-review data.

Raw tab-separated review files are read into string columns, typed, cleaned and
deduplicated into a curated Parquet table. From it the library builds
pre-aggregated analytics tables, a star schema (four dimensions and a review
fact) with reports over it, data-quality checks, landing-zone diagnostics and
streaming variants of the curation and vote-tracking jobs.

Every job is a DataFrame -> DataFrame function; reading and writing happen at
the edges and paths are always arguments.
"""

__version__ = "0.1.0"
