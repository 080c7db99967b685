import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlake.operators import asc_nulls_last, dense_keys, desc_nulls_last, expand_counts, pick_per_key
from reviewlake.operators.components import connected_components
from reviewlake.operators.near_duplicates import near_duplicate_pairs


def test_dense_keys_equal_global_row_number(spark):
    rng = random.Random(7)
    ids = sorted({str(rng.randint(0, 10 ** 7)) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    ranged = dense_keys(df, [F.col("id").asc()], "k", partitions=6)
    got = {r["id"]: r["k"] for r in ranged.collect()}
    assert got == {r["id"]: r["k"] for r in dense_keys(df, [F.col("id").asc()], "k").collect()}
    want = {r["id"]: r["k"] for r in df.select("id", F.row_number().over(Window.orderBy("id")).alias("k")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(ids) + 1))


def test_pick_per_key_matches_sorted_choice(spark):
    rows = [("a", None, "x"), ("a", 3, "y"), ("a", 3, "b"), ("b", None, None), ("b", None, "z"), ("c", 1, "q")]
    df = spark.createDataFrame(rows, "k string, d int, v string").repartition(3)
    got = {r["k"]: (r["d"], r["v"]) for r in pick_per_key(
        df, ["k"], [desc_nulls_last("d", "number"), asc_nulls_last("v")], ["d", "v"]).collect()}
    assert got == {"a": (3, "b"), "b": (None, "z"), "c": (1, "q")}


def test_expand_counts_restores_multiplicity(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 250)], "v string, n long")
    got = expand_counts(df, "n", chunk=7).groupBy("v").count().collect()
    assert sorted(tuple(r) for r in got) == [("a", 3), ("c", 250)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain plus random small pieces: the chain needs many label-propagation steps.
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(0, 300)]
    edges += [(f"m{rng.randint(0, 400):04d}", f"m{rng.randint(0, 400):04d}") for _ in range(250)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if k in got}
    assert set(want) - set(got) <= {a for a, b in edges if a == b}


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab) for _ in range(60)) for _ in range(40)]
    docs = [(f"d{i:03d}", text) for i, text in enumerate(base)]
    docs += [(f"e{i:03d}", base[i] + " extra words here") for i in range(10)]   # near copies
    docs += [(f"f{i:03d}", base[i].upper()) for i in range(5)]                   # same shingles
    docs += [("g000", "too short to count"), ("g001", None)]
    df = spark.createDataFrame(docs, "id string, body string")
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in near_duplicate_pairs(df, "id", "body").collect()}

    def sh(t):
        w = t.split()
        return {" ".join(w[i:i + 3]).lower() for i in range(len(w) - 2)} if len(w) >= 10 else None

    sets = {i: sh(t) for i, t in docs if t is not None and sh(t)}
    ids = sorted(sets)
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = ids[x], ids[y]
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.7 and abs(got[(a, b)] - j) < 1e-9


def test_pairs_of_one_text_are_made_in_several_tasks(spark):
    text = "one two three four five six seven eight nine ten eleven"
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.createDataFrame([(f"d{i:04d}", text) for i in range(2000)], "id string, body string")
        made = near_duplicate_pairs(df, "id", "body").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in made) == 2000 * 1999 // 2 and len(made) > 1


def test_near_duplicates_send_no_table_through_the_driver(spark):
    # The estimated sizes are small enough here for the planner to broadcast everything.
    df = spark.createDataFrame([(f"d{i:04d}", " ".join(f"w{i}x{j}" for j in range(40))) for i in range(50)], "id string, body string")
    plan = near_duplicate_pairs(df, "id", "body")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
