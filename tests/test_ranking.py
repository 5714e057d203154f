"""Global ranks spread over buckets equal one window over all rows."""

from carepath.operators import ranking
from carepath.session import cut_lineage


def cut_without_merging_parts(spark, df):
    """Small tables keep their partitions, as large ones do by themselves."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return cut_lineage(df)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _rows():
    # Made-up keys: repeated first column, ties broken by the second column,
    # and a null-free unique pair per row as the ranking requires.
    out = []
    for i in range(400):
        out.append((f"p{(i * 37) % 23:02d}", (i * 7919) % 1000 + i * 1000))
    return out


def test_bucketed_rank_equals_sorted_position(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "person string, t long")
    ranked = ranking.global_row_number(df, ["person", "t"], "r")
    got = {(r["person"], r["t"]): r["r"] for r in ranked.collect()}
    want = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert got == want


def test_one_value_may_hold_most_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "cut_lineage", lambda df: cut_without_merging_parts(spark, df))
    df = spark.createDataFrame([("hot" if i % 3 else f"p{i}", i) for i in range(3000)], "person string, t long")
    parts = ranking.ordered_parts(df.repartition(8), ["person", "t"]).where("person = 'hot'").groupBy("_part").count().collect()
    assert len(parts) > 1 and sum(r["count"] for r in parts) == 2000


def test_dense_rank_skips_nulls_and_repeats(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("c",), ("a",)], "v string")
    got = {r["v"]: r["rank"] for r in ranking.dense_rank_values(df, "v").collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_rank_within_groups(spark):
    rows = [("x", 5), ("x", 1), ("y", 3), ("x", 9), ("y", 2)]
    df = spark.createDataFrame(rows, "g string, t long")
    got = {(r["g"], r["t"]): r["rank"] for r in ranking.rank_within(df, ["g"], ["t"]).collect()}
    assert got == {("x", 1): 1, ("x", 5): 2, ("x", 9): 3, ("y", 2): 1, ("y", 3): 2}
