"""Raw file ingest: JSON lines and CSV files written by the test (made-up records)."""

import os
import tempfile

from pyspark.sql import functions as F
from vaultline.plans.staging import with_audit
from vaultline.sources.files import ingest_json_lines, ingest_order_csv, list_files, numbered_lines


def test_json_lines_keep_lineage_and_row_numbers(spark):
    root = tempfile.mkdtemp(prefix="json-files-")
    # Made-up customer records, one per line, with a blank line that is skipped.
    with open(os.path.join(root, "customer_001.json"), "w") as fh:
        fh.write('{"C_CUSTKEY": 1}\n\n{"C_CUSTKEY": 2}\n{"C_CUSTKEY": 3\n')
    with open(os.path.join(root, "customer_002.json"), "w") as fh:
        fh.write('{"C_CUSTKEY": 4}\n')
    rows = ingest_json_lines(spark, root, "CUSTOMER_SYSTEM", "2026-01-05 00:00:00").collect()
    got = sorted((os.path.basename(r.filename), r.file_row_seq, r.raw_json) for r in rows)
    assert got == [("customer_001.json", 1, '{"C_CUSTKEY": 1}'), ("customer_001.json", 2, '{"C_CUSTKEY": 2}'),
                   ("customer_001.json", 3, '{"C_CUSTKEY": 3'), ("customer_002.json", 1, '{"C_CUSTKEY": 4}')]
    assert {str(r.ldts) for r in rows} == {"2026-01-05 00:00:00"} and {r.rsrc for r in rows} == {"CUSTOMER_SYSTEM"}


def test_order_csv_files_land_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="csv-files-")
    # Made-up order lines: one valid, one with too few fields.
    with open(os.path.join(root, "orders_001.csv"), "w") as fh:
        fh.write("O_ORDERKEY,O_CUSTKEY,O_ORDERSTATUS,O_TOTALPRICE,O_ORDERDATE,O_ORDERPRIORITY,O_CLERK,O_SHIPPRIORITY,O_COMMENT\n")
        fh.write("1,2,O,10.40,2026-06-01,1-URGENT,Clerk#1,0,ok\n")
        fh.write("2,3,O\n")
    landed, quarantined = ingest_order_csv(spark, root, "ORDERS_SYSTEM", "2026-06-02 00:00:00")
    l = landed.collect()
    assert [(r.o_orderkey, int(r.o_totalprice), r.file_row_seq) for r in l] == [(1, 10, 1)]
    assert [(r.line_no, r.REASON) for r in quarantined.collect()] == [(3, "field_count")]


def test_with_audit_constants_and_columns(spark):
    df = spark.createDataFrame([("x", "2026-01-01 10:00:00")], "v string, t string")
    a = with_audit(df, "2026-01-05 00:00:00", "SRC").first()
    b = with_audit(df, F.col("t"), F.col("v")).first()
    assert str(a.LOAD_DATETIME) == "2026-01-05 00:00:00" and a.RECORD_SOURCE == "SRC"
    assert str(b.LOAD_DATETIME) == "2026-01-01 10:00:00" and b.RECORD_SOURCE == "x"


def test_lines_of_many_blocks_are_numbered_in_file_order(spark, tmp_path):
    # Made-up lines of very different lengths, some of them empty or with a carriage return.
    want = {}
    for name in ("a/one.json", "b c/two+1.json"):
        lines = ["x" * (i * 37 % 211) + ("\r" if i % 5 == 0 else "") for i in range(3000)]
        want[name] = lines
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes("".join(x + "\n" for x in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        paths = [r.path for r in list_files(spark, str(tmp_path), "*.json").collect()]
        lines = numbered_lines(spark, paths, root=str(tmp_path)).persist()
        assert spark.read.text(paths).rdd.getNumPartitions() > 10
        got = {name: [r.line for r in lines.where(F.col("filename") == name).orderBy("line_no").collect()] for name in want}
        assert got == want
        assert {(r.filename, r.a, r.b, r.n) for r in lines.groupBy("filename").agg(
            F.min("line_no").alias("a"), F.max("line_no").alias("b"), F.countDistinct("line_no").alias("n")).collect()} == {(n, 1, 3000, 3000) for n in want}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
