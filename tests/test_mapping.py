"""Loads from a declared mapping: against reference SQL, against a hashdiff text known in full, and repeated."""

import hashlib

import duckdb
import pytest

from vaultline.plans import queries as q
from vaultline.plans import reference_sql
from vaultline.plans.mapping import SUPPLY_SOURCES, load_sources, stored_hashes
from vaultline.plans.vault import scratch_store


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_supply_vault_matches_reference_sql(spark, data_dir, folder):
    con = duckdb.connect()
    for t in ("supplier", "part", "lineitem"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
    want = {(t, bytes(hk), hd and bytes(hd)) for t, hk, hd in con.execute(reference_sql.SUPPLY_VAULT_SQL).fetchall()}
    rows = q.spec_vault_load(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) == len(want)
    assert {(r.TABLE_NAME, bytes(r.HK), r.HASHDIFF and bytes(r.HASHDIFF)) for r in rows} == want


def test_rows_types_and_repeats(spark):
    # Made-up rows with missing keys, a repeated row and a second payload of one key.
    tables = {
        "supplier": spark.createDataFrame([(1, "Ann", 3, 1.5), (1, "Ann", 3, 1.5), (1, "Bo", 3, 1.5), (None, "x", 1, 0.0)],
                                          "s_suppkey long, s_name string, s_nationkey int, s_acctbal double"),
        "part": spark.createDataFrame([(0, "small ring", "Brand#2", "ECONOMY", 11, 900.0)],
                                      "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"),
        "lineitem": spark.createDataFrame([(7, 0, 1, 1, 2.0, 3.0, 0.0, 0.0, "A", "F", None), (7, None, 1, 2, 2.0, 3.0, 0.0, 0.0, "A", "F", None)],
                                          "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, l_extendedprice double, "
                                          "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp"),
    }
    store = scratch_store(spark, "mapping-test")
    first = load_sources(store, SUPPLY_SOURCES, tables.get, "2024-02-01 00:00:00")
    assert first == {"hub_supplier": 1, "sat_supplier": 2, "hub_part": 1, "sat_part": 1, "hub_order": 1, "link_order_line": 1, "sat_order_line": 2}
    part = stored_hashes(store, SUPPLY_SOURCES).where("TABLE_NAME = 'sat_part'").first()
    assert bytes(part.HASHDIFF) == hashlib.sha1(b"BRAND#2^SMALL RING^900.00^11^ECONOMY").digest()
    line = store.read("link_order_line").first()
    assert bytes(line.ORDER_LINE_HK) == hashlib.sha1(b"7^1^0^1").digest() and bytes(line.PART_HK) == hashlib.sha1(b"0").digest()
    assert set(load_sources(store, SUPPLY_SOURCES, tables.get, "2024-02-01 00:00:00").values()) == {0}
