import random

import pytest
from pyspark.sql import functions as F

from emporia.operators.dedup import first_per_key, latest_per_key
from emporia.operators.quantile import exact_median, kth_smallest
from emporia.operators.rank import competition_rank


@pytest.mark.parametrize("n", [1, 2, 3, 10, 5001])
def test_kth_smallest_matches_sorting(spark, n):
    rng = random.Random(n)
    values = [rng.choice([rng.expovariate(1.0) * 1e6, 5.0, -3.0, float(rng.randint(0, 10))]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    ranks = sorted({1, n, (n + 1) // 2, max(1, n // 3)})
    got = kth_smallest(df, "x", ranks, buckets=8, final_rows=50)
    ordered = sorted(values)
    assert got == {k: ordered[k - 1] for k in ranks}


def test_exact_median_averages_middle_pair(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_median(df, "x") == 2.5
    assert exact_median(df.where("x < 0"), "x") is None


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"s{i}", float(rng.choice([0, 0, 0, 1, 2, 3, 5, 8, 13, rng.randint(0, 1000)]))) for i in range(400)]
    rows.append(("none", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["rank"] for r in competition_rank(df, "v", "rank", buckets=8).collect()}
    for k, v in rows:
        expected = None if v is None else 1 + sum(1 for _, u in rows if u is not None and u > v)
        assert got[k] == expected


def test_first_per_key_keeps_earliest_and_null_key_once(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), ("b", 1, "only"), (None, 3, "n1"), (None, 1, "n2")],
        "k string, t int, v string",
    )
    got = {(r["k"], r["v"]) for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert got == {("a", "early"), ("b", "only"), (None, "n2")}


def test_latest_per_key_breaks_ties_by_smallest_other_columns(spark):
    df = spark.createDataFrame(
        [("a", 5, "f1", "z"), ("a", 5, "f1", "y"), ("a", 4, "f9", "x"), ("b", 1, "f1", None), ("b", 1, "f1", "c")],
        "k string, ingestion_timestamp int, source_file string, v string",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"a": "y", "b": None}
