"""Each check on rows made up for the test, with one violation planted per check."""

import datetime as dt

from pyspark.sql import functions as F

from vaultline.operators import quality

T = dt.datetime(2026, 1, 5)


def test_unique_reports_the_repeated_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "K string")
    assert [tuple(r) for r in quality.unique(df, "K", "t").collect()] == [("t", "K", "a", 2)]


def test_not_null_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "A int, B string")
    assert {r.COLUMN_NAME: r.FAILURES for r in quality.not_null(df, ["A", "B"], "t").collect()} == {"A": 0, "B": 2}


def test_relationships_count_orphan_rows_and_keys(spark):
    child = spark.createDataFrame([(1,), (7,), (7,), (8,), (None,)], "K int")
    parent = spark.createDataFrame([(1,), (2,)], "P int")
    row = quality.relationships(child, "K", parent, "P", "c", "p").first()
    assert (row.FAILURES, row.MISSING_KEYS) == (3, 2)


def test_accepted_values_report_what_is_not_listed(spark):
    df = spark.createDataFrame([("O",), ("o",), ("o",), (None,)], "S string")
    assert [(r.VALUE, r.N) for r in quality.accepted_values(df, "S", ["O"], "t").collect()] == [("o", 2)]


def test_unique_combination_takes_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (2, 2)], "A int, B int")
    row = quality.unique_combination(df, ["A", "B"], "t").first()
    assert (row.COLUMNS, row.FAILURES, row.ROWS_INVOLVED) == ("A,B", 1, 2)


def test_rule_violations_need_a_clear_verdict(spark):
    df = spark.createDataFrame([("Tier-1", 10), ("Tier-1", 99), ("Tier-1", None), ("Tier-2", 10)], "T string, P int")
    bad = quality.rule_violations(df, F.col("T") == "Tier-1", F.col("P") < 50)
    assert [tuple(r) for r in bad.collect()] == [("Tier-1", 10)]


def test_repeated_pairs(spark):
    df = spark.createDataFrame([("k", "h", 1), ("k", "i", 2), ("k", "h", 3)], "K string, H string, N int")
    assert [(r.HK, r.HASHDIFF, r.N) for r in quality.repeated_pairs(df, "K", "H", "s").collect()] == [("k", "h", 2)]


def test_reconcile_differing_tables_as_sets_and_multisets(spark):
    schema = "A int, T timestamp_ntz"
    a = spark.createDataFrame([(1, T), (1, T), (2, None), (3, T)], schema)
    b = spark.createDataFrame([(1, T), (2, None), (2, None), (2, None), (4, T)], schema)
    got = {r.MULTISET: (r.ONLY_A, r.ONLY_B) for r in quality.reconcile_both_ways(a, b, "t").collect()}
    assert got == {False: (1, 1), True: (2, 3)}
    assert quality.reconcile(a, b, "t", multiset=True).count() == 1
    empty = a.limit(0)
    assert {(r.ONLY_A, r.ONLY_B) for r in quality.reconcile_both_ways(empty, empty, "t").collect()} == {(0, 0)}


def test_reconcile_moves_hashes_that_tell_where_nulls_are(spark):
    schema = "A string, B string"
    a, b = spark.createDataFrame([("x", None), (None, None)], schema), spark.createDataFrame([(None, "x"), (None, None)], schema)
    both = quality.reconcile_both_ways(a, b, "t")
    assert {(r.ONLY_A, r.ONLY_B) for r in both.collect()} == {(1, 1)}
    assert "hashpartitioning(_h0" in both._jdf.queryExecution().executedPlan().toString()
