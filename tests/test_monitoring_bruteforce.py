"""Landing monitors against brute-force Python references: schema drift, duplicates, hash collisions."""

import json

import pyarrow.parquet as pq
import pytest

from vaultline.plans import queries as q

from test_customer_bruteforce import PAYLOAD, staged_rows

EXPECTED = {"C_CUSTKEY", "C_NAME", "C_ADDRESS", "C_NATIONKEY", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT", "C_COMMENT"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_json_schema_drift(spark, path):
    fields, bad = {}, []
    for r in pq.read_table(f"{path}/cust_landing.parquet").to_pylist():
        try:
            obj = json.loads(r["raw_json"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            bad.append(r["ldts"])
            continue
        for name in set(obj) - EXPECTED:
            fields.setdefault(name, []).append(r["ldts"])
    fields["<unparseable>"] = bad

    def bounds(ts):
        seen = [t for t in ts if t is not None]
        return (len(ts), min(seen) if seen else None, max(seen) if seen else None)

    want = {k: bounds(v) for k, v in fields.items()}
    got = {r.FIELD_NAME: (r.ROWS, r.FIRST_LDTS, r.LAST_LDTS) for r in q.json_schema_drift(spark, path).collect()}
    assert got == want


def test_customer_duplicates_and_collisions(spark, path):
    staged = [r for r in staged_rows(path) if r["CUSTOMER_HK"] is not None]
    pairs, payloads = {}, {}
    for r in staged:
        pairs.setdefault((r["CUSTOMER_HK"], r["CUSTOMER_HASHDIFF"]), []).append(r["LOAD_DATETIME"])
        payloads.setdefault(r["CUSTOMER_HASHDIFF"], []).append(tuple(r[c] for c in PAYLOAD))
    want_dups = {k: (len(v), len(set(v))) for k, v in pairs.items() if len(v) > 1}
    got_dups = {(bytes(r.HK), bytes(r.HASHDIFF)): (r.N, r.LOADS)
                for r in q.landing_duplicates(spark, path).collect() if r.FEED == "customer"}
    assert got_dups == want_dups
    want_coll = {hd: (len(set(p)), len(p)) for hd, p in payloads.items() if len(set(p)) >= 2}
    got_coll = {bytes(r.CUSTOMER_HASHDIFF): (r.PAYLOADS, r.ROWS) for r in q.hash_collisions(spark, path).collect()}
    assert got_coll == want_coll
