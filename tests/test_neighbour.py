"""The neighbour lookup by key and day against a plain per-key window, with one hot key."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultline.operators.history import neighbour_value


def test_neighbour_matches_window_with_a_hot_key(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [("hot", base + dt.timedelta(minutes=i), f"h{i % 7}") for i in range(3000)]
    rows += [(f"k{j}", base + dt.timedelta(hours=i), f"v{(i * j) % 3}") for j in range(50) for i in range(5)]
    rows += [(None, base, "n")]
    df = spark.createDataFrame(rows, "K string, T timestamp_ntz, V string")
    w = Window.partitionBy("K").orderBy("T", "V")
    want = df.select("K", "T", "V", F.lag("V").over(w).alias("P"), F.lead("T").over(w).alias("N"))
    got = neighbour_value(df, "K", ["T", "V"], "V", "P")
    got = neighbour_value(got, "K", ["T", "V"], "T", "N", following=True)
    assert sorted(got.select("K", "T", "V", "P", "N").collect(), key=repr) == sorted(want.collect(), key=repr)


def test_order_columns_without_a_day(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "K string, T int, V string")
    got = {(r.K, r.T): r.P for r in neighbour_value(df, "K", ["T"], "V", "P").collect()}
    assert got == {("a", 1): None, ("a", 2): "x", ("b", 1): None}
