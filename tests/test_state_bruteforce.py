"""Customer state as of a time, and the per-day customer dimension, against the Python reference."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from vaultline.plans import queries as q

from test_customer_bruteforce import PAYLOAD, reference, spine

AT = dt.datetime(2026, 3, 31, 23, 59, 59, 999000)


def version_at(sat_rows, when):
    """Per key, the satellite row with the greatest load time at or before ``when`` (ties: greater hashdiff)."""
    best = {}
    for r in sat_rows:
        if r["LOAD_DATETIME"] > when:
            continue
        k = r["CUSTOMER_HK"]
        if k not in best or (r["LOAD_DATETIME"], r["CUSTOMER_HASHDIFF"]) > (best[k]["LOAD_DATETIME"], best[k]["CUSTOMER_HASHDIFF"]):
            best[k] = r
    return best


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, reference(path)


def test_state_as_of(spark, case):
    path, (_, hub, sat) = case
    at = version_at(sat, AT)
    want = []
    for hk, custkey, _, _ in hub:
        r = at.get(hk)
        want.append((hk, custkey, *[r[c] if r else None for c in PAYLOAD], r["LOAD_DATETIME"] if r else None))
    cols = ["CUSTOMER_HK", "C_CUSTKEY", *PAYLOAD, "LOAD_DATETIME"]
    got = [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
           for r in q.state_as_of(spark, path).select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dim_customer_as_of_on_sampled_days(spark, case):
    path, (_, hub, sat) = case
    nations = {r["n_nationkey"]: (r["n_name"], r["n_regionkey"]) for r in pq.read_table(f"{path}/nation_feed.parquet").to_pylist()}
    regions = {r["r_regionkey"]: r["r_name"] for r in pq.read_table(f"{path}/region_feed.parquet").to_pylist()}
    days = spine(sat)
    sample = days[::30] + [days[-1]]
    ids = {hk: custkey for hk, custkey, _, _ in hub}
    want = []
    for day in sample:
        for hk, r in version_at(sat, day).items():
            if hk not in ids:
                continue
            nk = r["C_NATIONKEY"]
            name, rk = nations.get(int(nk), (None, None)) if nk is not None else (None, None)
            want.append((ids[hk], day, r["C_NAME"], r["C_ADDRESS"], r["C_PHONE"], r["C_ACCTBAL"], r["C_MKTSEGMENT"],
                         r["C_COMMENT"], name, regions.get(rk) if rk is not None else None, r["LOAD_DATETIME"]))
    got = [tuple(r) for r in q.dim_customer_as_of(spark, path).collect() if r.AS_OF_DATE in set(sample)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
