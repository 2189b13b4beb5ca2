"""History of customer fields outside the fixed schema, against plain Python over the same records."""

import json

import pytest

from vaultline.functions.hashing import hash_key
from vaultline.plans import queries as q
from vaultline.plans.extra_fields import field_history, unexpected_fields


def value_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def key_of(record):
    """The record's key; different records may share a file and row number."""
    try:
        return int(float(json.loads(record)["C_CUSTKEY"]))
    except (ValueError, TypeError, KeyError):
        return None


def expected_history(rows):
    """Rows: (key, record, load time, source), as staged."""
    seen = {}
    for key, record, time, source in rows:
        for name, value in json.loads(record).items():
            if name not in q.EXPECTED_CUSTOMER_FIELDS:
                text = value_text(value)
                seen.setdefault((key, name), []).append((time, (text or "").strip(" ").upper(), source, text))
    out = []
    for (key, name), values in seen.items():
        previous = None
        for time, text, source, value in sorted(values, key=lambda v: (*v[:3], v[3] is not None, v[3] or "")):
            if text != previous:
                out.append((key, name, value, time, source))
            previous = text
    return sorted(out, key=repr)


def test_made_up_fields(spark):
    records = [('{"C_CUSTKEY": 1, "x": "Gold", "n": {"a": [1, 2.50]}}', 1), ('{"C_CUSTKEY": 1, "x": " gold "}', 2), ('{"C_CUSTKEY": 1, "x": null}', 3),
               ('{"C_CUSTKEY": 1}', 4), ('{"C_CUSTKEY": 1, "x": "Gold", "X": true}', 5), ('{"C_CUSTKEY": 2, "x": null}', 1), ('{"c_custkey": 3, "x": "no key"}', 1)]
    landing = spark.createDataFrame([(r, f"2026-01-0{d}", "S", "f", 1) for r, d in records], "raw_json string, ldts string, rsrc string, filename string, file_row_seq long")
    rows = field_history(unexpected_fields(landing.withColumn("ldts", landing.ldts.cast("timestamp_ntz")), q.EXPECTED_CUSTOMER_FIELDS))
    keys = {bytes(r.k): r.id for r in spark.range(4).select("id", hash_key("id").alias("k")).collect()}
    assert sorted(((keys[bytes(r.CUSTOMER_HK)], r.FIELD_NAME, r.FIELD_VALUE, r.LOAD_DATETIME.day) for r in rows.collect()), key=repr) == sorted([
        (1, "x", "Gold", 1), (1, "n", '{"a":[1,2.5]}', 1), (1, "x", None, 3), (1, "x", "Gold", 5), (1, "X", "true", 5), (2, "x", None, 1)], key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_landed_fields(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    flat = q.customer_json_flatten(spark, folder).where("REJECT_REASON IS NULL AND C_CUSTKEY IS NOT NULL")
    where = ["FILENAME", "FILE_ROW_SEQ"]
    staged = flat.select(*where, "C_CUSTKEY", "LOAD_DATETIME", "RECORD_SOURCE").distinct()
    records = q.cust_landing(spark, folder).selectExpr("filename AS FILENAME", "file_row_seq AS FILE_ROW_SEQ", "ldts AS LOAD_DATETIME", "rsrc AS RECORD_SOURCE", "raw_json").distinct()
    pairs = staged.join(records, [*where, "LOAD_DATETIME", "RECORD_SOURCE"]).withColumn("k", hash_key("C_CUSTKEY")).collect()
    rows = [(bytes(r.k), r.raw_json, r.LOAD_DATETIME, r.RECORD_SOURCE) for r in pairs if key_of(r.raw_json) == r.C_CUSTKEY]
    got = [(bytes(r.CUSTOMER_HK), r.FIELD_NAME, r.FIELD_VALUE, r.LOAD_DATETIME, r.RECORD_SOURCE) for r in q.sat_customer_extra_fields(spark, folder).collect()]
    assert sorted(got, key=repr) == expected_history(rows) and got
