"""The star schema loaded batch by batch, with surrogate keys that never change.

A load curates only its batch's lines and compares them with the stored rows of the same reviews. Reviews that
are new or changed are written with their keys; the rows they replace are listed. Customers, products and
categories that are new to their dimension are numbered in parallel above the highest key so far. So a load
writes what it brings, not the warehouse.

The tables are catalog views over the folders in force: the fact leaves out replaced rows, and a product has the
attributes last written. A commit file names the folders and the batches loaded. A load that stops before its
commit has no effect, and loading a batch again changes nothing. When there are many folders, the rows in force
are written to new ones.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import pick_per_key
from reviewlake.plans import curation as C
from reviewlake.plans import star as S
from reviewlake.schemas import CURATED_SCHEMA, DIMENSION_KEYS, STAR_SCHEMA, ddl
from reviewlake.session import scratch_path
from reviewlake.sources.parquet import write_parquet
from reviewlake.sources.parts import commit, latest_commit, read_folders

MOST_FOLDERS = 32
KEYS = ["customer_key", "product_key", "category_key"]
# Stored tables: reviews with their keys and the number of the load that wrote them, reviews replaced by a later
# load, and the dimensions' members. Products also keep the load, since their attributes change.
STORED = {
    "reviews": [*CURATED_SCHEMA, *((key, "int") for key in KEYS), ("load", "int")],
    "replaced": [("review_id", "string"), ("load", "int")],
    "dim_date": STAR_SCHEMA["dim_date"],
    "dim_category": STAR_SCHEMA["dim_category"],
    "dim_customer": STAR_SCHEMA["dim_customer"],
    "dim_product": [*STAR_SCHEMA["dim_product"], ("load", "int")],
}


_PRODUCT = [column for column, _ in STORED["dim_product"][1:]]
# The rows in force out of all stored ``{rows}``; other tables are in force as they are.
IN_FORCE = {
    "reviews": "SELECT r.* FROM {rows} r LEFT ANTI JOIN {replaced} x USING (review_id, load)",
    "dim_product": f"SELECT product_key, {', '.join(f'last.{c}' for c in _PRODUCT)} FROM (SELECT product_key, "
                   f"max_by(struct({', '.join(_PRODUCT)}), load) AS last FROM {{rows}} GROUP BY product_key)",
}


def in_force(spark: SparkSession, state: dict, name: str) -> DataFrame:
    """The rows of a stored table that are in force."""
    rows, replaced = (read_folders(spark, state.get(n, []), ddl(STORED[n])) for n in (name, "replaced"))
    if name not in IN_FORCE:
        return rows
    return spark.sql(IN_FORCE[name], rows=rows, **({"replaced": replaced} if name == "reviews" else {}))


def _folders_sql(state: dict, name: str) -> str:
    """All rows of a stored table, for the text of a view."""
    return "(" + " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in state[name]) + ")"


def _changed_reviews(stored: DataFrame, fresh: DataFrame, load: int) -> DataFrame:
    """Fresh rows that win against the stored one of the same review, with the load and product of that one in ``old``.

    An equal stored row stays.
    """
    payload = [c for c in C.LINE_COLUMNS if c != "review_id"]
    before = stored.select(*C.LINE_COLUMNS, "load").join(fresh.select("review_id"), "review_id", "left_semi")
    both = before.unionByName(fresh.select(*C.LINE_COLUMNS, F.lit(load).alias("load")))
    old = F.max(F.when(F.col("load") < load, F.struct("load", "product_id"))).alias("old")
    kept = pick_per_key(both, ["review_id"], [*C.survivor_order(), "load"], [*payload, "load"], extra=[old])
    return C.finish_curated(kept.where(F.col("load") == load), keep=["old"])


def _new_members(members: DataFrame, known: DataFrame, key: str, highest: int) -> DataFrame:
    """``members`` not among ``known``, numbered above ``highest``.

    Every task numbers its own rows, in steps of the number of tasks, so keys have gaps where tasks differ in size.
    Write the result before its keys are used: they are fixed then.
    """
    same = [members[c].eqNullSafe(known[c]) for c in members.columns]
    new = members.join(known.select(*members.columns), same, "left_anti")
    tasks = int(new.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    number = F.lit(highest + 1) + row * tasks + F.spark_partition_id()
    return new.repartition(tasks, *members.columns).withColumn(key, number.cast("int"))


def load_batch(spark: SparkSession, lines: DataFrame, batch: int, root: str, most_folders: int = MOST_FOLDERS) -> None:
    """Load the raw lines of one landing batch into the warehouse below ``root``, unless it is loaded already.

    Afterwards, :func:`publish` lets the catalog's tables show what was loaded.
    """
    root = root.rstrip("/")
    state = latest_commit(spark, root)
    if batch in state.get("batches", []):
        return
    load = len(state.get("batches", [])) + 1
    current = lambda name: in_force(spark, state, name)

    def written(name: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{name}-{load:06d}-{uuid.uuid4().hex[:8]}"
        write_parquet(rows.select(*[column for column, _ in STORED[name]]), path)
        state[name] = [*state.get(name, []), path]
        return read_folders(spark, [path], ddl(STORED[name]))

    def pinned(rows: DataFrame) -> DataFrame:
        """``rows`` as written to the shared folder, since several steps read them."""
        path = scratch_path(spark, "warehouse-load")
        write_parquet(rows, path)
        return spark.read.schema(rows.schema).parquet(path)

    fresh = pinned(C.curate_reviews(lines))
    stored = current("reviews")
    changed = pinned(_changed_reviews(stored, fresh, load))

    dims = {name: current(name) for name in STORED if name.startswith("dim_")}
    last = [dims[name].select(F.lit(name).alias("name"), F.col(key).alias("key")) for name, key in DIMENSION_KEYS.items()]
    highest = dict(reduce(DataFrame.unionByName, last).groupBy("name").agg(F.max("key")).collect())
    new = lambda name, *members: _new_members(changed.select(*members).where(F.col(members[0]).isNotNull()).distinct(),
                                              dims[name], DIMENSION_KEYS[name], highest.get(name, 0))
    written("dim_date", S.dim_date(changed).join(dims["dim_date"].select("date_key"), "date_key", "left_anti"))
    customers = dims["dim_customer"].unionByName(written("dim_customer", new("dim_customer", "customer_id")))
    categories = dims["dim_category"].unionByName(written("dim_category", new("dim_category", "product_category", "marketplace")))

    # A product's attributes follow its reviews, so those of every product touched are looked up again.
    touched = changed.select("product_id").union(changed.where("old is not null").select("old.product_id")).distinct()
    named = ["review_id", "product_id", "product_parent", "product_title"]
    remaining = (stored.select(*named).join(touched, "product_id", "left_semi")
                 .join(changed.select("review_id"), "review_id", "left_anti"))
    attributes = pick_per_key(remaining.unionByName(changed.select(*named)), ["product_id"], ["review_id"], named[2:])
    known = dims["dim_product"].select("product_id", F.col("product_key").alias("known"))
    products = written("dim_product", new("dim_product", "product_id").join(attributes, "product_id", "right")
                       .join(known, "product_id", "left")
                       .withColumn("product_key", F.coalesce("known", "product_key")).withColumn("load", F.lit(load)))
    written("reviews", S.with_surrogate_keys(changed, customers, products, categories).withColumn("load", F.lit(load)))
    replaced = changed.where("old is not null").select("review_id", "old.load")
    written("replaced", replaced)

    if max(len(state[name]) for name in STORED) > most_folders:
        merged = {name: in_force(spark, state, name) for name in STORED if name != "replaced"}
        for name in STORED:
            state[name] = []
        for name, rows in merged.items():
            written(name, rows)
        written("replaced", replaced.limit(0))
    state["batches"] = [*state.get("batches", []), batch]
    commit(spark, root, state)


def publish(spark: SparkSession, root: str, database: str) -> None:
    """Let the tables of ``database`` show what is loaded: the dimensions, ``fact_reviews``, and the reviews behind it."""
    state = latest_commit(spark, root.rstrip("/"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STORED:
        if name != "replaced":
            columns = ", ".join(column for column, _ in STAR_SCHEMA.get(name, STORED[name]))
            text = IN_FORCE.get(name, "SELECT * FROM {rows}").format(
                rows=_folders_sql(state, name), replaced=_folders_sql(state, "replaced"))
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM ({text})")
    spark.sql(f"""CREATE OR REPLACE VIEW `{database}`.`fact_reviews` AS
        SELECT review_id, customer_key, product_key, CAST(date_format(review_date, 'yyyyMMdd') AS int) AS date_key,
               category_key, star_rating, helpful_votes, total_votes, helpful_ratio,
               verified_purchase AS verified_purchase_flag, vine AS vine_flag
        FROM `{database}`.`reviews`""")


def fact_with_ids(spark: SparkSession, database: str) -> DataFrame:
    """The fact with the customer and product ids that its keys stand for."""
    return spark.table(f"`{database}`.`reviews`").select(*S.fact_columns(), "customer_id", "product_id")
