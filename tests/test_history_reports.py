"""Reports over an order's or customer's history, against plain Python over the same rows."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from vaultline.plans import queries as q
from vaultline.sources.landing import flatten_customers


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def owners(folder):
    by_order = {}
    for r in pq.read_table(f"{folder}/order_landing.parquet").to_pylist():
        if None not in (r["o_orderkey"], r["o_custkey"], r["ldts"]):
            by_order.setdefault(r["o_orderkey"], set()).add((r["ldts"], r["o_custkey"]))
    out = []
    for order, seen in by_order.items():
        kept = []
        for t, c in sorted(seen):
            if not kept or kept[-1][1] != c:
                kept.append((t, c))
        ends = [t for t, _ in kept[1:]] + [None]
        out += [(order, c, t, end, end is None) for (t, c), end in zip(kept, ends)]
    return out


def test_order_owner_history(spark, folder):
    got = [tuple(r) for r in q.order_owner_history(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(owners(folder), key=repr)


def test_status_transitions(spark, folder):
    rows = {}
    for r in q.stage_orders(spark, folder).where("ORDER_HK IS NOT NULL").collect():
        rows.setdefault(r.O_ORDERKEY, []).append(r)
    want = Counter()
    for key, rs in rows.items():
        rs.sort(key=lambda r: (r.LOAD_DATETIME, bytes(r.ORDER_HASHDIFF), r.RECORD_SOURCE))
        prev = None
        for r in rs:
            status = (r.O_ORDERSTATUS or "").strip(" ").upper()
            if status != prev:
                want[(key, r.LOAD_DATETIME, prev, status)] += 1
            prev = status
    got = Counter((r.O_ORDERKEY, r.LOAD_DATETIME, None if r.PREV_STATUS is None else r.PREV_STATUS.strip(" ").upper(),
                   (r.O_ORDERSTATUS or "").strip(" ").upper()) for r in q.changed_rows(spark, folder).collect())
    assert {(k[0], k[1], k[2] or None, k[3]): n for k, n in want.items()} == {
        (k[0], k[1], k[2] or None, k[3]): n for k, n in got.items()}


def test_tier_trend_counts_each_day(spark, folder):
    by_order = {}
    for r in q.vault(spark, folder).bv_sat_order.collect():
        by_order.setdefault(bytes(r.ORDER_HK), []).append((r.LOAD_DATETIME, bytes(r.ORDER_HASHDIFF), r.ORDER_PRIORITY_BUCKET))
    day = min(v[0] for vs in by_order.values() for v in vs).date()
    want = Counter()
    while day <= dt.date(2026, 6, 30):
        at = dt.datetime.combine(day, dt.time(23, 59, 59, 999000))
        for vs in by_order.values():
            seen = [v for v in vs if v[0] <= at]
            if seen:
                want[(at, max(seen)[2])] += 1
        day += dt.timedelta(days=1)
    got = {(r.AS_OF_DATE, r.ORDER_PRIORITY_BUCKET): r.ORDERS for r in q.tier_counts_by_as_of_date(spark, folder).collect()}
    assert got == dict(want)


def test_revenue_counts_an_order_once_for_its_present_customer(spark, folder):
    present = {o: c for o, c, _, _, current in owners(folder) if current}
    names = {r.CUSTOMER_ID: (r.REGION_NAME, r.NATION_NAME) for r in q.dim_customer(spark, folder).collect()}
    want = {}
    for r in q.dim_order(spark, folder).collect():
        if present.get(r.ORDER_ID) in names:
            month = r.O_ORDERDATE and r.O_ORDERDATE.replace(day=1)
            n, value = want.get((*names[present[r.ORDER_ID]], month), (0, 0))
            want[(*names[present[r.ORDER_ID]], month)] = (n + 1, value + (r.O_TOTALPRICE or 0))
    got = {(r.REGION_NAME, r.NATION_NAME, r.ORDER_MONTH): (r.ORDERS, r.REVENUE)
           for r in q.revenue_by_nation_month(spark, folder).collect()}
    assert got == want


def test_every_dimension_row_has_a_landed_row(spark, folder):
    rows = q.mart_lineage_to_files(spark, folder).collect()
    assert len({(r.FEED, r.BUSINESS_KEY, r.FILENAME, r.FILE_ROW_SEQ) for r in rows}) == len(rows)
    found = {(r.FEED, int(r.BUSINESS_KEY), r.LOAD_DATETIME) for r in rows}
    shown = {("customer", int(r.CUSTOMER_ID), r.EFFECTIVE_DTS) for r in q.dim_customer(spark, folder).collect()}
    shown |= {("orders", int(r.ORDER_ID), r.EFFECTIVE_DTS) for r in q.dim_order(spark, folder).collect()}
    assert found == shown


def test_published_digests(spark, folder):
    got = {r.TABLE_NAME: r for r in q.upstream_hash_match(spark, folder).collect()}
    for table, pk, nk, feed in (("hub_customer", "CUSTOMER_HK", "C_CUSTKEY", "upstream_digests_customer"),
                                ("hub_order", "ORDER_HK", "O_ORDERKEY", "upstream_digests_order")):
        hub = {int(r[nk]): bytes(r[pk]).hex() for r in q.vault(spark, folder).table(table).collect()}
        published = {r[nk.lower()]: r["digest"] for r in pq.read_table(f"{folder}/{feed}.parquet").to_pylist()}
        both = [(hub[k], published[k]) for k in hub.keys() & published.keys()]
        assert got[table].MATCHED == sum(d is not None and d.lower() == h for h, d in both) > 0
        assert got[table].NO_DIGEST == sum(d is None for _, d in both)
        assert got[table].NOT_PUBLISHED == len(hub.keys() - published.keys())
        assert got[table].NOT_LANDED == len(published.keys() - hub.keys())
        assert sum(got[table][1:]) == len(hub.keys() | published.keys())


def test_decimal_text_is_no_integer_but_a_whole_number_is(spark):
    # Records made up for the test.
    rows = [('{"C_CUSTKEY": "12.0"}',), ('{"C_CUSTKEY": 12.0}',), ('{"C_CUSTKEY": " 12 "}',), ('{"C_CUSTKEY": 12.5}',)]
    landed = spark.createDataFrame(rows, "raw_json string").selectExpr(
        "*", "timestamp_ntz'2026-01-05' ldts", "'S' rsrc", "'f' filename", "1L file_row_seq")
    got = [(r.C_CUSTKEY, r.REJECT_REASON) for r in flatten_customers(landed).collect()]
    assert got == [(None, "bad_value"), (12, None), (12, None), (None, "bad_value")]


def test_rows_apart_by_a_microsecond_are_no_repeats(spark, data_dir, tmp_path):
    orders = spark.read.parquet(f"{data_dir}/sf0.001/order_landing.parquet").where("ldts IS NOT NULL").limit(1)
    later = orders.selectExpr("* EXCEPT (ldts)", "ldts + INTERVAL '0.000001' SECOND AS ldts").select(orders.columns)
    orders.union(later).union(later).write.parquet(str(tmp_path / "two" / "order_landing.parquet"))
    spark.read.parquet(f"{data_dir}/sf0.001/cust_landing.parquet").limit(1).write.parquet(
        str(tmp_path / "two" / "cust_landing.parquet"))
    rows = {r.FEED: r for r in q.landing_file_summary(spark, str(tmp_path / "two")).collect()}
    assert (rows["orders"].ROWS, rows["orders"].REPEATED_ROWS) == (3, 1)


def scans_of_versions(df):
    """The lines of a plan that read stored versions, which alone have hashdiffs."""
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line and "_HASHDIFF" in line]
    assert scans
    return scans


def test_revenue_reads_only_the_version_columns_it_shows(spark, data_dir):
    assert not any("COMMENT" in line for line in scans_of_versions(q.revenue_by_nation_month(spark, f"{data_dir}/sf0.001")))


def test_lineage_reads_only_the_keys_of_versions(spark, data_dir):
    assert not any("COMMENT" in line for line in scans_of_versions(q.mart_lineage_to_files(spark, f"{data_dir}/sf0.001")))
