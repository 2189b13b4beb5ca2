"""The direct-feed report against its reference SQL run by DuckDB on the same tables."""

import duckdb

from vaultline.plans import queries as q


def test_direct_feed_report_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ("customer", "orders", "nation", "region"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = [tuple(r) for r in con.execute(q.DIRECT_FEED_REPORT_SQL).fetchall()]
    got = [tuple(r) for r in q.direct_feed_orders_by_region_tier(spark, folder).collect()]
    assert got == want
