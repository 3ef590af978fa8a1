import hashlib

from pyspark.sql import functions as F

from orderlens.functions.exprs import floor_days, keyed_uniform, parse_ts, round_half_away


def test_parse_ts_accepts_only_the_exact_layout(spark):
    values = [" 2017-02-28 14:00:00 ", "2017-02-30 14:00:00", "0000-00-00 00:00:00", "31/12/2017 10:00", "N/A", "",
              None, "2017-1-05 10:00:00", "2017-01-05T10:00:00", "??", "null"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r[0] for r in df.select(parse_ts("s")).collect()]
    assert str(out[0]) == "2017-02-28 14:00:00"
    assert out[1:] == [None] * (len(values) - 1)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-66.666,), (None,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0).alias("a")).collect()]
    assert got[:2] == [3.0, -3.0]
    got2 = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got2[2] == 0.13 and got2[3] == -66.67 and got2[4] is None and got2[5] == 0.0


def test_floor_days_counts_elapsed_time(spark):
    rows = [("2017-01-10 12:00:00", "2017-01-11 00:00:00"), ("2017-01-11 12:00:00", "2017-01-11 00:00:00"),
            ("2017-01-12 00:00:00", "2017-01-11 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r[0] for r in df.select(floor_days("a", "b")).collect()] == [-1, 0, 1]


def test_keyed_uniform_matches_md5_rule(spark):
    keys = ["abc", "0f3e", "x" * 32]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(keyed_uniform("discount", "k")).collect()]
    want = [int(hashlib.md5(f"42:discount:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want
