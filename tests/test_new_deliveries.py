"""New landing files are seen by reports of the same session, and interrupted work is finished."""

import os
import shutil
from datetime import datetime

from vaultline.operators import quality
from vaultline.plans import queries as q


def test_reports_follow_new_landing_files(spark, data_dir, tmp_path):
    folder = str(tmp_path / "landing")
    os.mkdir(folder)  # the data folder may be read-only, and a copied tree would be too
    shutil.copyfile(f"{data_dir}/sf0.001/order_landing.parquet", f"{folder}/order_landing.parquet")
    feed = spark.read.parquet(f"{data_dir}/sf0.001/cust_landing.parquet")
    path = f"{folder}/cust_landing.parquet"
    feed.orderBy("filename", "file_row_seq").limit(50).write.parquet(path)
    before = q.current_rows(spark, folder).count()
    feed.write.mode("append").parquet(path)
    after = q.current_rows(spark, folder).count()
    assert before <= 50 < after
    assert after == q.current_rows(spark, f"{data_dir}/sf0.001").count()


def test_age_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-07 12:00:00' AS t")
        assert quality.freshness(df, "t", "2026-03-08 12:00:00", 24, "feed").first().AGE_HOURS == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
