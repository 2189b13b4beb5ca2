"""Customer-side jobs against a brute-force Python reference (json, hashlib, sorting).

The reference follows the written rules directly, row by row, with no Spark:
flatten each landing record, stage it with hash texts and SHA-1, then build the
hub, the satellite and the point-in-time pointers by sorting.
"""

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from vaultline.plans import queries as q

PAYLOAD = ["C_NAME", "C_ADDRESS", "C_NATIONKEY", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT", "C_COMMENT"]
STRINGS = ["C_NAME", "C_ADDRESS", "C_PHONE", "C_MKTSEGMENT", "C_COMMENT"]
BAD = object()


def integer(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return BAD
    t = v.strip(" \t\n\r") if isinstance(v, str) else str(v)
    if t == "":
        return None
    if not re.fullmatch(r"[+-]?[0-9]+" if isinstance(v, str) else r"[+-]?[0-9]+(\.0+)?", t):
        return BAD
    d = Decimal(t).to_integral_value()
    return d if abs(d) < Decimal(10) ** 38 else BAD


def money(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return BAD
    try:
        d = Decimal(v.strip(" \t\n\r") if isinstance(v, str) else str(v))
    except InvalidOperation:
        return BAD
    if not d.is_finite():
        return BAD
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 10 else BAD


def flatten(raw):
    try:
        obj = json.loads(raw, parse_float=Decimal)
    except ValueError:
        return None, False
    if not isinstance(obj, dict):
        return None, False
    out, bad = {}, False
    for f in ["C_CUSTKEY", "C_NATIONKEY"]:
        out[f] = integer(obj.get(f))
    out["C_ACCTBAL"] = money(obj.get("C_ACCTBAL"))
    for f in STRINGS:
        v = obj.get(f)
        out[f] = None if v is None else (v if isinstance(v, str) else str(v))
    for f, v in list(out.items()):
        if v is BAD:
            out[f], bad = None, True
    return out, bad


def text(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        s = f"{v:.2f}" if v.as_tuple().exponent == -2 else str(int(v))
    else:
        s = v
    s = s.strip(" ").upper()
    return s or None


def sha1(s):
    return None if s is None else hashlib.sha1(s.encode("utf-8")).digest()


def staged_rows(path):
    rows = []
    for r in pq.read_table(f"{path}/cust_landing.parquet").to_pylist():
        flat, bad = flatten(r["raw_json"])
        if flat is None or r["ldts"] is None or bad:
            continue
        flat["LOAD_DATETIME"], flat["RECORD_SOURCE"] = r["ldts"], r["rsrc"]
        flat["CUSTOMER_HK"] = sha1(text(flat["C_CUSTKEY"]))
        parts = [text(flat[c]) for c in sorted(PAYLOAD, key=str.lower)]
        flat["CUSTOMER_HASHDIFF"] = sha1("^".join("-1" if p is None else p for p in parts))
        rows.append(flat)
    return rows


def nulls_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def reference(path):
    staged = [r for r in staged_rows(path) if r["CUSTOMER_HK"] is not None]
    by_key = {}
    for r in staged:
        by_key.setdefault(r["CUSTOMER_HK"], []).append(r)
    hub, sat = [], []
    for hk, rows in by_key.items():
        first = min(rows, key=lambda r: nulls_first([r["LOAD_DATETIME"], r["RECORD_SOURCE"]]))
        hub.append((hk, first["C_CUSTKEY"], first["LOAD_DATETIME"], first["RECORD_SOURCE"]))
        rows.sort(key=lambda r: nulls_first([r["LOAD_DATETIME"], r["CUSTOMER_HASHDIFF"], r["RECORD_SOURCE"]]
                                            + [r[c] for c in PAYLOAD]))
        prev = None
        for r in rows:
            if r["CUSTOMER_HASHDIFF"] != prev:
                sat.append(r)
            prev = r["CUSTOMER_HASHDIFF"]
    return staged_rows(path), hub, sat


def spine(sat, today=dt.date(2026, 6, 30)):
    first = min(r["LOAD_DATETIME"] for r in sat).date()
    days = []
    d = first
    while d <= today and len(days) < 3660:
        days.append(dt.datetime.combine(d, dt.time(23, 59, 59, 999000)))
        d += dt.timedelta(days=1)
    return days


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, reference(path)


def cols(df, names):
    return sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.select(*names).collect()),
                  key=repr)


def test_stage_customer(spark, case):
    path, (staged, _, _) = case
    names = ["C_CUSTKEY", *PAYLOAD, "LOAD_DATETIME", "RECORD_SOURCE", "CUSTOMER_HK", "CUSTOMER_HASHDIFF"]
    want = sorted((tuple(r[c] for c in names) for r in staged), key=repr)
    assert cols(q.stage_customer(spark, path), names) == want


def test_hub_customer(spark, case):
    path, (_, hub, _) = case
    got = cols(q.hub_customer(spark, path), ["CUSTOMER_HK", "C_CUSTKEY", "LOAD_DATETIME", "RECORD_SOURCE"])
    assert got == sorted(hub, key=repr)


def test_sat_customer(spark, case):
    path, (_, _, sat) = case
    names = ["CUSTOMER_HK", "CUSTOMER_HASHDIFF", *PAYLOAD, "LOAD_DATETIME", "RECORD_SOURCE"]
    want = sorted((tuple(r[c] for c in names) for r in sat), key=repr)
    assert cols(q.sat_customer(spark, path), names) == want


def test_pit_customer(spark, case):
    path, (_, hub, sat) = case
    versions = {}
    for r in sat:
        versions.setdefault(r["CUSTOMER_HK"], []).append(r["LOAD_DATETIME"])
    want = []
    for day in spine(sat):
        for hk, *_ in hub:
            seen = [t for t in versions.get(hk, []) if t <= day]
            top = max(seen) if seen else None
            want.append((hk, day, hk if top else None, top))
    names = ["CUSTOMER_HK", "AS_OF_DATE", "SAT_CUSTOMER_DETAILS_PK", "SAT_CUSTOMER_DETAILS_LDTS"]
    assert cols(q.pit_customer(spark, path), names) == sorted(want, key=repr)


def test_landing_file_summary(spark, case):
    path, _ = case
    want = {}
    for feed, table, key in (("customer", "cust_landing", None), ("orders", "order_landing", "o_orderkey")):
        rows = pq.read_table(f"{path}/{table}.parquet").to_pylist()
        by_file = {}
        for r in rows:
            by_file.setdefault(r["filename"], []).append(r)
        for name, rs in by_file.items():
            rejected, keys = 0, set()
            for r in rs:
                if feed == "customer":
                    flat, bad = flatten(r["raw_json"])
                    ok = flat is not None and not bad and r["ldts"] is not None
                    k = flat["C_CUSTKEY"] if ok else None
                else:
                    ok = r["ldts"] is not None
                    k = r[key] if ok else None
                rejected += not ok
                if k is not None:
                    keys.add(k)
            distinct = {tuple(sorted(r.items())) for r in rs}
            ts = [r["ldts"] for r in rs if r["ldts"] is not None]
            want[(feed, name)] = (len(rs), rejected, len(keys), len(rs) - len(distinct),
                                  min(ts) if ts else None, max(ts) if ts else None)
    got = {(r.FEED, r.FILENAME): (r.ROWS, r.REJECTED, r.DISTINCT_KEYS, r.REPEATED_ROWS, r.FIRST_LDTS, r.LAST_LDTS)
           for r in q.landing_file_summary(spark, path).collect()}
    assert got == want
