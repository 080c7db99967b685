"""Words of review texts that tell unhappy reviews from happy ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_words(text: str) -> Column:
    """The words of a text: its unbroken runs of letters of any script, in lower case. A ``<br />`` is a space."""
    plain = F.regexp_replace(text, "(?i)<br />", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)"), 1), lambda word: F.lower(word))


def complaint_terms_by_category(curated: DataFrame, top: int = 50) -> DataFrame:
    """Per category, the ``top`` words in a far larger share of low-rated than of high-rated reviews.

    One or two stars are low, four or five are high. The gap between the two shares is compared as a fraction of
    integers, so equal gaps are equal whatever their size, and go to the first word by code point.
    """
    low, high = F.col("star_rating") <= 2, F.col("star_rating") >= 4
    rated = curated.where(F.col("product_category").isNotNull() & (low | high))
    counts = [F.count_if(low).alias("low_reviews"), F.count_if(high).alias("high_reviews")]
    words = (rated.select("product_category", "star_rating", F.explode(F.array_distinct(text_words("review_body"))).alias("word"))
             .groupBy("product_category", "word").agg(*counts).where("low_reviews > 0"))
    totals = rated.groupBy("product_category").agg(
        F.count_if(low).alias("_low"), F.greatest(F.count_if(high), F.lit(1)).alias("_high"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    # Of one category, all gaps have the denominator low * high.
    gap = wide("low_reviews") * wide("_high") - wide("high_reviews") * wide("_low")
    order = Window.partitionBy("product_category").orderBy(F.desc("_gap"), "word")
    return (words.join(totals, "product_category").withColumn("_gap", gap)
            .withColumn("term_rank", F.row_number().over(order)).where(F.col("term_rank") <= top)
            .select("product_category", "term_rank", "word", "low_reviews", "high_reviews",
                    (F.col("low_reviews") / F.col("_low") - F.col("high_reviews") / F.col("_high")).alias("share_gap")))


# Check SQL (DuckDB dialect), an independent statement of the result used by the tests, over review_rows.
def _complaint_terms_sql() -> str:
    from reviewlake.plans.curation import CURATED_REVIEWS_SQL
    return "WITH curated AS (" + CURATED_REVIEWS_SQL + r"""),
r AS (SELECT review_id, product_category, star_rating < 3 AS low, review_body FROM curated
      WHERE product_category IS NOT NULL AND star_rating <> 3),
t AS (SELECT product_category, CAST(count(*) FILTER (WHERE low) AS HUGEINT) AS all_low,
             CAST(greatest(count(*) FILTER (WHERE NOT low), 1) AS HUGEINT) AS all_high FROM r GROUP BY 1),
w AS (SELECT DISTINCT review_id, product_category, low,
             lower(unnest(regexp_extract_all(regexp_replace(review_body, '<br />', ' ', 'gi'), '\p{L}+'))) AS word FROM r),
c AS (SELECT product_category, word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS high_reviews
      FROM w GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category
                                        ORDER BY low_reviews * all_high - high_reviews * all_low DESC, word) AS INTEGER) AS term_rank
      FROM c JOIN t USING (product_category) WHERE low_reviews > 0)
SELECT product_category, term_rank, word, low_reviews, high_reviews,
       low_reviews / CAST(all_low AS DOUBLE) - high_reviews / CAST(all_high AS DOUBLE) AS share_gap
FROM k WHERE term_rank <= 50
"""


COMPLAINT_TERMS_SQL = _complaint_terms_sql()
