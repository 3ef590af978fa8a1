"""The distributed ranking operators against Spark's own single-partition window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import quantiles
from orderlens.operators.quantiles import grouped_quantiles, quantile_value, quantile_values, quantiles_of
from orderlens.operators.ranking import rows_ahead, rows_behind, running_totals, top_k


def _rows(n=500, seed=7):
    rnd = random.Random(seed)
    # Few distinct values, so ties are common; a NULL group key appears too.
    return [(f"k{i:04d}", rnd.choice(["a", "b", None]), rnd.randint(0, 20), rnd.random()) for i in range(n)]


def test_running_totals_match_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id string, g string, v int, w double").repartition(7)
    got = running_totals(df, [F.col("v").desc(), F.col("id").asc()], sums={"cum": F.col("v")}, buckets=5)
    w = Window.orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.select("id", F.row_number().over(w).alias("position"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert sorted(got.select("id", "position", "cum").collect()) == sorted(want.collect())


def test_partitioned_running_totals_restart_per_group(spark):
    df = spark.createDataFrame(_rows(), "id string, g string, v int, w double")
    got = running_totals(df, [F.col("w").asc(), F.col("id").asc()], sums={"cum": F.col("v")}, partition_by=["g"],
                         buckets=4)
    w = Window.partitionBy("g").orderBy(F.col("w").asc(), F.col("id").asc())
    want = df.select("id", F.row_number().over(w).alias("position"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert sorted(got.select("id", "position", "cum").collect()) == sorted(want.collect())


def test_top_rows_know_how_many_rows_lie_behind_and_ahead(spark):
    df = spark.createDataFrame(_rows(), "id string, g string, v int, w double")
    w = Window.orderBy("v")
    want = {r["id"]: r for r in df.select(
        "id", (F.rank().over(w) - 1).alias("behind"), (F.rank().over(Window.orderBy(F.col("v").desc())) - 1).alias("ahead")).collect()}
    for k in (1, 30, 500):  # the cut at 30 runs through equal values
        top = top_k(df, k, [F.col("v").desc(), F.col("id").asc()])
        got = top.select("id", rows_behind(df, top, "v").alias("behind"), rows_ahead(df, top, "v").alias("ahead")).collect()
        assert len(got) == k and all(r == want[r["id"]] for r in got)


@pytest.mark.parametrize("bracket_rows", [1, 50, 100_000])
def test_quantiles_equal_spark_percentile(spark, monkeypatch, bracket_rows):
    monkeypatch.setattr(quantiles, "BRACKET_ROWS", bracket_rows)
    rnd = random.Random(11)
    # Heavy ties, a value holding a third of the rows, NULLs and negative values.
    values = [rnd.randint(-50, 400) for _ in range(600)] + [77] * 300 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    probs = [0.0, 0.1, 0.25, 0.5, 0.8, 0.95, 1.0]
    want = df.agg(F.percentile(F.col("v").cast("double"), probs)).first()[0]
    found = quantiles_of(df, {"a": (F.col("v"), probs), "b": (F.col("v") * 2, [0.5])})
    assert found["a"].values == want and found["b"].values == [2 * want[3]]


def test_quantiles_of_one_row_and_of_no_rows(spark):
    one = spark.createDataFrame([(5.5,), (None,)], "v double")
    got = quantile_values(one, F.col("v"), [0.25, 0.9])
    assert spark.range(1).select(got.getItem(0), got.getItem(1)).first() == (5.5, 5.5)
    none = one.filter(F.col("v").isNull())
    assert spark.range(1).select(quantile_value(none, F.col("v"), 0.5)).first()[0] is None


def test_grouped_quantiles_equal_spark_percentile_per_group(spark):
    rnd = random.Random(5)
    # Group "hot" holds most rows; a NULL key is a group; group "empty" has only NULL values.
    rows = [("hot", rnd.randint(0, 300)) for _ in range(700)] + [("hot", 42)] * 200
    rows += [(rnd.choice(["a", "b", None]), rnd.randint(-20, 20)) for _ in range(150)]
    rows += [("one", 9), ("empty", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.8, 1.0]
    want = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile(F.col("v").cast("double"), probs).alias("q"))
            .collect()}
    got = grouped_quantiles(df, ["g"], {"q": (F.col("v"), probs), "m": (F.col("v") * 2, [0.5])}, buckets=3).collect()
    assert {r["g"]: r["q"] for r in got} == want
    assert {r["g"]: (r["m"] or [None])[0] for r in got} == {g: (None if q is None else 2 * q[2]) for g, q in want.items()}
