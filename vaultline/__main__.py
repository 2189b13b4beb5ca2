"""Command line: load a delivery folder into a vault, build everything, or run the checks alone.

    python -m vaultline load  --landing DIR --vault DIR
    python -m vaultline build --landing DIR --vault DIR
    python -m vaultline check --landing DIR

``load`` appends what the vault lacks (a repeat inserts nothing) and prints rows
inserted per table.  ``build`` also lands the drop folder, rebuilds what derives from the vault,
publishes the marts and runs the checks; it prints the rows of every object.  ``check`` prints
one status per check.  ``build`` and ``check`` exit with 1 when a check fails, after the statuses
are stored.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vaultline")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the landing tables of a folder into a vault")
    load.add_argument("--landing", required=True)
    load.add_argument("--vault", required=True)
    build = sub.add_parser("build", help="load the vault and rebuild, publish and check everything on top of it")
    build.add_argument("--landing", required=True)
    build.add_argument("--vault", required=True)
    check = sub.add_parser("check", help="run the vault checks; exit 1 when one fails")
    check.add_argument("--landing", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vaultline-{args.command}").getOrCreate()
    if args.command == "load":
        from vaultline.plans.load import load_vault
        from vaultline.plans.store import VaultStore
        from vaultline.sources.landing import read_table

        store = VaultStore(spark, args.vault)
        inserted = load_vault(store, read_table(spark, args.landing, "cust_landing"),
                              read_table(spark, args.landing, "order_landing"))
        print(json.dumps(inserted))
        return 0
    if args.command == "build":
        return run_build(spark, args.landing, args.vault)
    from vaultline.plans.queries import check_suite

    results = check_suite(spark, args.landing)
    results.show(100, truncate=False)
    return int(results.where("STATUS = 'fail'").count() > 0)


def run_build(spark: SparkSession, landing: str, vault: str) -> int:
    """One scheduled build of a lasting vault from the files landed so far; 1 if a check failed."""
    from vaultline.plans.build import build, check_results
    from vaultline.plans.ingest import LANDING_TABLE, ingest_drop
    from vaultline.plans.store import VaultStore
    from vaultline.sources.landing import read_table

    store = VaultStore(spark, vault)
    ingest_drop(store, read_table(spark, landing, "order_csv_drop"))
    orders = read_table(spark, landing, "order_landing").unionByName(store.read(LANDING_TABLE))
    now = dt.datetime.now()
    number = int(now.timestamp())
    rows = build(store, read_table(spark, landing, "cust_landing"), orders, read_table(spark, landing, "nation_feed"),
                 read_table(spark, landing, "region_feed"), number=number, today=str(now.date()), now=str(now), reference_ts=str(now))
    print(json.dumps({name: count for _, name, count in rows}))
    statuses = check_results(store, number)
    statuses.show(100, truncate=False)
    return int(statuses.where("STATUS = 'fail'").count() > 0)


if __name__ == "__main__":
    sys.exit(main())
