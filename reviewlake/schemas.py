"""Column lists and types of the raw, curated and star-schema tables."""

from __future__ import annotations

# The 15 review fields of a raw line, in the order the landing feed lists them.
RAW_REVIEW_FIELDS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes",
    "total_votes", "vine", "verified_purchase", "review_headline", "review_body",
    "review_date",
]

# Raw lines carry the path of the file they came from as a 16th column.
RAW_COLUMNS = RAW_REVIEW_FIELDS + ["source_file"]

# Curated review table: name and Spark type, in output order.
CURATED_SCHEMA = [
    ("review_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("product_parent", "string"),
    ("product_category", "string"),
    ("product_title", "string"),
    ("review_headline", "string"),
    ("review_body", "string"),
    ("review_date", "date"),
    ("star_rating", "int"),
    ("helpful_votes", "bigint"),
    ("total_votes", "bigint"),
    ("helpful_ratio", "double"),
    ("verified_purchase", "boolean"),
    ("vine", "boolean"),
    ("marketplace", "string"),
    ("etl_processed_at", "timestamp"),
]
CURATED_COLUMNS = [name for name, _ in CURATED_SCHEMA]

# Headline given to reviews that arrive without one.
MISSING_HEADLINE = "[No Title]"

# Staged star schema, as written by the staging job.
STAR_SCHEMA = {
    "dim_date": [("date_key", "int"), ("review_date", "date"), ("year", "smallint"),
                 ("month", "smallint"), ("day", "smallint"), ("day_of_week", "smallint"),
                 ("quarter", "smallint")],
    "dim_category": [("category_key", "int"), ("product_category", "string"),
                     ("marketplace", "string")],
    "dim_product": [("product_key", "int"), ("product_id", "string"),
                    ("product_parent", "string"), ("product_title", "string")],
    "dim_customer": [("customer_key", "int"), ("customer_id", "string")],
    "fact_reviews": [("review_id", "string"), ("customer_key", "int"), ("product_key", "int"),
                     ("date_key", "int"), ("category_key", "int"), ("star_rating", "int"),
                     ("helpful_votes", "bigint"), ("total_votes", "bigint"),
                     ("helpful_ratio", "double"), ("verified_purchase_flag", "boolean"),
                     ("vine_flag", "boolean")],
}

# Warehouse tables: declared types, including text widths that a load must respect.
WAREHOUSE_SCHEMA = {
    "dim_date": [("date_key", "int"), ("review_date", "timestamp"), ("year", "smallint"),
                 ("month", "smallint"), ("day", "smallint"), ("day_of_week", "smallint"),
                 ("quarter", "smallint")],
    "dim_category": [("category_key", "int"), ("product_category", "varchar(50)"),
                     ("marketplace", "varchar(5)")],
    "dim_product": [("product_key", "int"), ("product_id", "varchar(50)"),
                    ("product_parent", "varchar(50)"), ("product_title", "varchar(1000)")],
    "dim_customer": [("customer_key", "int"), ("customer_id", "varchar(20)")],
    "fact_reviews": [("review_id", "varchar(20)"), ("customer_key", "int"),
                     ("product_key", "int"), ("date_key", "int"), ("category_key", "int"),
                     ("star_rating", "smallint"), ("helpful_votes", "bigint"),
                     ("total_votes", "bigint"), ("helpful_ratio", "double"),
                     ("verified_purchase_flag", "boolean"), ("vine_flag", "boolean")],
}

# Load order: dimensions before the fact.
STAR_TABLES = ["dim_date", "dim_category", "dim_product", "dim_customer", "fact_reviews"]
DIMENSION_KEYS = {"dim_date": "date_key", "dim_category": "category_key",
                  "dim_product": "product_key", "dim_customer": "customer_key"}


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL column list such as ``a int, b string``."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)
