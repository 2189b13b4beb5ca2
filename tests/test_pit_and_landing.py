"""Point-in-time edges, JSON flattening and CSV line parsing on made-up rows."""

import datetime as dt


from vaultline.operators import pit
from vaultline.sources.landing import flatten_customers


def test_pit_end_of_day_edges_and_keys_before_first_sighting(spark):
    sat = spark.createDataFrame([
        ("a", dt.datetime(2026, 1, 1, 10)),
        ("a", dt.datetime(2026, 1, 2, 23, 59, 59, 999000)),
        ("b", dt.datetime(2026, 1, 2, 23, 59, 59, 999500)),
    ], "K string, LOAD_DATETIME timestamp_ntz")
    hub = spark.createDataFrame([("a",), ("b",)], "K string")
    first, last = pit.spine_bounds(sat, "2026-01-03")
    rows = {(r.K, r.AS_OF_DATE.day): r.S_LDTS for r in pit.pit(hub, "K", {"S": sat}, first, last).collect()}
    assert len(rows) == 6
    assert rows[("a", 1)] == dt.datetime(2026, 1, 1, 10)
    assert rows[("a", 2)] == dt.datetime(2026, 1, 2, 23, 59, 59, 999000)
    assert rows[("b", 2)] is None
    assert rows[("b", 3)] == dt.datetime(2026, 1, 2, 23, 59, 59, 999500)


def test_spine_is_empty_for_future_start_and_capped(spark):
    sat = spark.createDataFrame([(dt.datetime(2030, 1, 1),)], "LOAD_DATETIME timestamp_ntz")
    assert pit.as_of_dates(sat, "2026-01-01").count() == 0
    old = spark.createDataFrame([(dt.datetime(2015, 1, 1),)], "LOAD_DATETIME timestamp_ntz")
    assert pit.as_of_dates(old, "2026-01-01", max_days=3660).count() == 3660


def test_flatten_customer_json_reasons(spark):
    # Made-up landing records: valid, padded key, bad balance, truncated JSON, null load time.
    rows = [
        ('{"C_CUSTKEY": 1, "C_NAME": "x", "C_ACCTBAL": 1.005}', dt.datetime(2026, 1, 1)),
        ('{"C_CUSTKEY": " 12 ", "C_NATIONKEY": ""}', dt.datetime(2026, 1, 1)),
        ('{"C_CUSTKEY": 3, "C_ACCTBAL": "n/a"}', dt.datetime(2026, 1, 1)),
        ('{"C_CUSTKEY": 4', dt.datetime(2026, 1, 1)),
        ('{"C_CUSTKEY": 5}', None),
        ('{"c_custkey": 6}', dt.datetime(2026, 1, 1)),
    ]
    df = spark.createDataFrame([(j, t, "SRC", "f", i) for i, (j, t) in enumerate(rows)],
                               "raw_json string, ldts timestamp_ntz, rsrc string, filename string, file_row_seq bigint")
    out = {r.FILE_ROW_SEQ: r for r in flatten_customers(df).collect()}
    assert str(out[0].C_ACCTBAL) == "1.01" and out[0].REJECT_REASON is None
    assert int(out[1].C_CUSTKEY) == 12 and out[1].C_NATIONKEY is None and out[1].REJECT_REASON is None
    assert out[2].REJECT_REASON == "bad_value" and out[2].C_ACCTBAL is None
    assert out[3].REJECT_REASON == "bad_json" and out[3].C_CUSTKEY is None
    assert out[4].REJECT_REASON == "null_ldts"
    assert out[5].C_CUSTKEY is None and out[5].REJECT_REASON is None


def test_pointers_that_stay_the_same_are_one_row_until_days_are_asked_for(spark):
    sat = spark.createDataFrame([("a", dt.datetime(2026, 1, 1, 10)), ("a", dt.datetime(2026, 1, 20, 10))], "K string, LOAD_DATETIME timestamp_ntz")
    hub = spark.createDataFrame([("a",)], "K string")
    first, last = pit.spine_bounds(sat, "2026-01-31")
    spans = pit.pit_spans(hub, "K", {"S": sat}, first, last)
    assert [(r.FIRST_DAY.day, r.LAST_DAY.day, r.S_LDTS.day) for r in spans.orderBy("FIRST_DAY").collect()] == [(1, 19, 1), (20, 31, 20)]
    days = pit.each_day(spans, "K")
    assert days.columns == ["K", "AS_OF_DATE", "S_PK", "S_LDTS"] and days.count() == 31
