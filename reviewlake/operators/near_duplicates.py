"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts are cut into shingles (consecutive three-word sequences, lower-cased),
and each shingle is hashed once to 64 bits. Texts with exactly the same
shingles are first gathered into one group, so copies are compared only once.
Each group gets ``bands * rows`` min-hashes, the smallest of its shingle hashes
under that many orders; groups sharing all ``rows`` of any band become
candidates, and every candidate's Jaccard similarity is then computed from the
whole sets of hashes, so reported similarities are exact. With 20 bands of 5
rows a pair at similarity 0.9 is missed with probability (1 - 0.9^5)^20 < 2e-8
and one at 0.8 with 4e-4, while one at 0.2 becomes a candidate with
probability 0.006, so candidates grow like the pairs reported.

All joins are shuffled. The planner takes an array for a few bytes, and would
otherwise send whole tables of shingles through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one text are paired in several tasks if there are more than this.
COPIES_PER_SHARE = 200
WORD_SEPARATOR = r"\s+"


def words(text: Column | str) -> Column:
    """The words of a text: its runs of non-space characters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(F.trim(F.regexp_replace(c, WORD_SEPARATOR, " ")), " ")


def shingle_hashes(word_array: Column, size: int = 3) -> Column:
    """Sorted 64-bit hashes of the distinct ``size``-word sequences of a word array."""
    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(w, i, size))))

    # As an argument, the words are computed once and not at every position.
    return F.sort_array(F.array_distinct(F.transform(F.array(word_array), hashed)[0]))


def band_rows(groups: DataFrame, bands: int, rows: int) -> DataFrame:
    """``_key`` and ``_bucket`` for each band of each group: a hash of the band's number and its min-hashes."""
    orders = np.random.default_rng(3).integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = batch.column("_sh")
            hashes = sets.flatten().to_numpy().view(np.uint64)
            starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            for band, multipliers in enumerate(orders):
                bucket = np.full(len(starts), band, np.uint64)
                for multiplier in multipliers:
                    bucket = (bucket ^ np.minimum.reduceat(hashes * multiplier, starts)) * np.uint64(0xD1342543DE82EF95)
                    bucket ^= bucket >> np.uint64(32)
                yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(bucket.view(np.int64))],
                                                 names=["_key", "_bucket"])

    return groups.select("_key", "_sh").mapInArrow(run, "_key string, _bucket long")


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         min_words: int = 10, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of different documents with shingle Jaccard similarity at least ``threshold``.

    Returns ``id_a`` < ``id_b`` and the exact ``similarity``.
    """
    text = words(F.lower(text_col))
    hashed = (docs.where(F.size(text) >= min_words)
                  .select(F.col(id_col).alias("_id"), shingle_hashes(text).alias("_sh")))
    keyed = hashed.withColumn("_key", F.md5(F.array_join(F.col("_sh").cast("array<string>"), ","))).checkpoint(eager=True)
    groups = keyed.groupBy("_key").agg(F.first("_sh").alias("_sh"), F.count("*").alias("_n")).checkpoint(eager=True)
    banded = band_rows(groups, bands, rows).checkpoint(eager=True)
    left, right = banded.alias("l"), banded.hint("merge").alias("r")
    candidates = (left.join(right, (F.col("l._bucket") == F.col("r._bucket")) & (F.col("l._key") < F.col("r._key")))
                      .select(F.col("l._key").alias("_a"), F.col("r._key").alias("_b")).distinct())
    sets_a = groups.select(F.col("_key").alias("_a"), F.col("_sh").alias("_sa")).hint("merge")
    sets_b = groups.select(F.col("_key").alias("_b"), F.col("_sh").alias("_sb")).hint("merge")
    common = F.size(F.array_intersect("_sa", "_sb"))
    scored = (candidates.join(sets_a, "_a").join(sets_b, "_b")
                        .select("_a", "_b", (common / (F.size("_sa") + F.size("_sb") - common)).alias("similarity"))
                        .filter(F.col("similarity") >= threshold))
    ma = keyed.select(F.col("_key").alias("_a"), F.col("_id").alias("_x")).hint("merge")
    mb = keyed.select(F.col("_key").alias("_b"), F.col("_id").alias("_y")).hint("merge")
    across = (scored.join(ma, "_a").join(mb, "_b").where(F.col("_x") != F.col("_y"))
                    .select(F.least("_x", "_y").alias("id_a"), F.greatest("_x", "_y").alias("id_b"),
                            "similarity"))
    shared = groups.where("_n > 1").select("_key", F.ceil(F.col("_n") / COPIES_PER_SHARE).cast("int").alias("_shares"))
    members = keyed.select("_key", "_id").join(shared.hint("merge"), "_key")
    # One side is dealt into shares, the other is repeated for each of them.
    x = members.withColumn("_share", F.pmod(F.xxhash64("_id"), "_shares").cast("int")).alias("x")
    y = (members.withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
                .hint("merge").alias("y"))
    within = (x.join(y, (F.col("x._key") == F.col("y._key")) & (F.col("x._share") == F.col("y._share"))
                     & (F.col("x._id") < F.col("y._id")))
               .select(F.col("x._id").alias("id_a"), F.col("y._id").alias("id_b"),
                       F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
