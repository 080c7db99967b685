"""Catalog tables: the typed star-schema warehouse, clustered storage and named raw/curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.schemas import RAW_REVIEW_FIELDS, STAR_TABLES, WAREHOUSE_SCHEMA, ddl
from reviewlake.sources.tsv import raw_tsv_sql

# Bucket count of the fact table, co-locating each product's reviews.
FACT_BUCKETS = 16


def _table(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def forget_table(spark: SparkSession, table: str) -> None:
    """Take ``table`` out of the catalog, if it is there; its files stay.

    Raises for a managed table, since Spark would delete its files with it.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table and is left as it is")
        spark.sql(f"DROP TABLE {table}")


def point_table(spark: SparkSession, table: str, path: str) -> None:
    """Make ``table`` read the Parquet folder ``path``, in place of any folder it read before."""
    forget_table(spark, table)
    spark.catalog.createTable(table, path, source="parquet")


def point_view(spark: SparkSession, view: str, path: str) -> None:
    """Make ``view`` read the Parquet folder ``path``.

    Unlike a table, of which a session remembers the files, a view shows its new folder to all open sessions.
    """
    if spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType != "VIEW":
        forget_table(spark, view)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def create_star_tables(spark: SparkSession, database: str, location: str,
                       fact_buckets: int = FACT_BUCKETS, suffix: str = "") -> None:
    """Create the database and its five typed star tables below ``location``.

    Tables of these names that lie elsewhere are taken out of the catalog; their
    files stay. The fact is bucketed by product key and sorted by date and
    category key inside each bucket, so grouping or joining on the product needs
    no shuffle; dimensions are written sorted by their key. Choose
    ``fact_buckets`` so that a bucket fits one task. ``suffix`` is added to every
    table name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STAR_TABLES:
        layout = ""
        if name == "fact_reviews":
            layout = (f" CLUSTERED BY (product_key) SORTED BY (date_key, category_key)"
                      f" INTO {fact_buckets} BUCKETS")
        table = _table(database, name + suffix)
        forget_table(spark, table)
        spark.sql(f"CREATE TABLE {table} ({ddl(WAREHOUSE_SCHEMA[name])}) USING parquet{layout} "
                  f"LOCATION '{location.rstrip('/')}/{name}'")


def publish_star_tables(spark: SparkSession, database: str, suffix: str) -> None:
    """Give the loaded tables created with ``suffix`` their plain names, in place of earlier ones."""
    for name in STAR_TABLES:
        forget_table(spark, _table(database, name))
        spark.sql(f"ALTER TABLE {_table(database, name + suffix)} RENAME TO {_table(database, name)}")


def _typed(df: DataFrame, name: str) -> DataFrame:
    """``df``'s columns picked by name and cast to the warehouse types, in table order."""
    cols = []
    for column, kind in WAREHOUSE_SCHEMA[name]:
        target = "string" if kind.startswith("varchar") else kind
        cols.append(F.col(column).cast(target).alias(column))
    return df.select(*cols)


def bulk_load(df: DataFrame, database: str, name: str, suffix: str = "",
              fact_buckets: int = FACT_BUCKETS) -> None:
    """Load staged rows into a newly created typed table.

    Columns are matched by name and cast to the declared types; text longer
    than a declared width fails the load instead of being cut. Dimensions are
    sorted by key as they are written. The fact's rows are brought together by
    bucket first, so each bucket is one sorted file.
    """
    typed = _typed(df, name)
    if name == "fact_reviews":
        typed = typed.repartition(fact_buckets, "product_key")
    else:
        typed = typed.sortWithinPartitions(WAREHOUSE_SCHEMA[name][0][0])
    typed.write.insertInto(_table(database, name + suffix))


def write_clustered(df: DataFrame, table: str, path: str, bucket_by: str | None = None,
                    sort_by: list[str] | None = None, buckets: int = FACT_BUCKETS) -> DataFrame:
    """Save ``df`` as the catalog table ``table`` in the new folder ``path``; return it read back.

    With ``bucket_by``, each of the ``buckets`` buckets is one file sorted by
    ``sort_by``. Without it the rows are only sorted within each file.
    """
    forget_table(df.sparkSession, table)
    if bucket_by is None:
        rows = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = rows.write
    else:
        writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def _below(column: str):
    return lambda bound: bound < F.col(column)


def write_tiled(df: DataFrame, table: str, path: str, by: tuple[str, str], rows_per_file: int = 5_000_000,
                least_stripes: int = 10) -> DataFrame:
    """Save ``df`` as the catalog table ``table`` so that a filter on either column of ``by`` skips most files.

    Each column's values are cut into stripes that hold about equally many rows, and every pair of stripes is a
    tile with its own file. A value lies in one stripe, so a look-up meets one row or column of tiles; all others
    are skipped by the smallest and largest values that Parquet keeps. NULLs go to the first stripe. The table
    has one more column, ``tile``. Returns it read back.
    """
    stripes = max(least_stripes, int((df.count() / rows_per_file) ** 0.5) + 1)
    shares = [i / stripes for i in range(1, stripes)]
    numbers = []
    for column, bounds in zip(by, df.approxQuantile(list(by), shares, 0.1 / stripes)):
        bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<double>")
        numbers.append(F.size(F.filter(bounds, _below(column))))
    tiled = df.withColumn("tile", numbers[0] * stripes + numbers[1])
    forget_table(df.sparkSession, table)
    tiled.repartition("tile").write.partitionBy("tile").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def register_tables(spark: SparkSession, raw_root: str, curated_table: str,
                    raw_view: str = "raw", curated_view: str = "curated") -> None:
    """Make the raw landing folder and the curated table queryable by short names.

    Both are catalog views, so other sessions on the same catalog see them and they
    outlive this one. The raw view re-reads the folder each time it is queried, so
    files added later, at any depth, are seen without registering again. It applies
    the per-file header mapping of the TSV reader and holds the 15 review fields as
    strings. The curated view follows ``curated_table`` (such as ``reviews.curated``),
    which every refresh lets show its own result.
    """
    fields = ", ".join(f"`{f}`" for f in RAW_REVIEW_FIELDS)
    spark.sql(f"CREATE OR REPLACE VIEW `{raw_view}` AS "
              f"SELECT {fields} FROM ({raw_tsv_sql(spark, raw_root)})")
    spark.sql(f"CREATE OR REPLACE VIEW `{curated_view}` AS SELECT * FROM {curated_table}")


def describe_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per column of each named table: table name, column name and simple type name."""
    rows = []
    for table in tables:
        for field in spark.table(table).schema.fields:
            rows.append((table, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def rows_by_category(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Rows of each named table per product category, NULL being a category of its own."""
    counts = [spark.table(table).groupBy("product_category").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(table).alias("table_name"), "product_category", "row_count") for table in tables]
    return reduce(DataFrame.unionByName, counts)
