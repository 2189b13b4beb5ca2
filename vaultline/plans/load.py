"""The vault load job: stage both feeds once, then load every vault table in order.

A load reads whole landing tables (or any slice of them) and inserts only what
the vault lacks, so repeating it inserts nothing.  Tables are loaded in a fixed
order (hubs, link, satellites, business satellite); each table's rows are
published atomically, and the loaders are idempotent, so a load interrupted
between tables is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import DEFAULT_SPEC, HashSpec
from vaultline.model import (
    CUSTOMER_COLUMNS,
    HUB_CUSTOMER,
    HUB_ORDER,
    LDTS,
    LINK_CUSTOMER_ORDER,
    REFERENCE_SOURCE,
    RSRC,
    SAT_CUSTOMER,
    SAT_ORDER,
    VAULT_TABLES,
    SatSpec,
)
from vaultline.operators.business import business_sat_delta
from vaultline.operators.raw_vault import hub_delta, link_delta, sat_delta
from vaultline.plans.mapping import CUSTOMER_FEED, ORDER_FEED, Source
from vaultline.plans.staging import STAGE_CUSTOMER_COLUMNS, STAGE_ORDER_COLUMNS, staged_by_key
from vaultline.plans.store import VaultStore
from vaultline.sources.landing import (
    NATION_COLUMNS,
    REGION_COLUMNS,
    conform_orders,
    flatten_customers,
    reference_table,
)

# Deliveries of fewer rows are dealt over the cores, larger ones over the session's shuffle partitions.
SMALL_DELIVERY = 1_000_000
_STAGED = {SAT_CUSTOMER.name: STAGE_CUSTOMER_COLUMNS, SAT_ORDER.name: STAGE_ORDER_COLUMNS}


@dataclass
class LoadOptions:
    """How a load treats the stored vault.

    ``bv_per_key`` takes business-satellite rows newer than each order's own
    latest stored row instead of the table-wide high-water mark.
    ``quarantine`` appends rejected landing rows to quarantine tables.
    """

    spec: HashSpec = DEFAULT_SPEC
    bv_per_key: bool = False
    quarantine: bool = True
    before_commit: Callable[[str], None] | None = None
    tables: tuple[str, ...] = field(default=VAULT_TABLES)


def _quarantine(store: VaultStore, rejected: DataFrame, name: str, keys: list[str], opts: LoadOptions) -> None:
    existing = store.read(name)
    new = rejected if existing is None else rejected.join(existing.select(*keys), keys, "left_anti")
    store.append(new, name, before_commit=opts.before_commit)


def load_vault(
    store: VaultStore,
    cust_landing: DataFrame | None,
    order_landing: DataFrame | None,
    opts: LoadOptions | None = None,
) -> dict[str, int]:
    """Load one delivery into the vault; returns rows inserted per vault table.

    Either feed may be None.  A table that does not exist yet is created (first
    load); otherwise only rows it lacks are appended.
    """
    opts = opts or LoadOptions()
    cached: list[DataFrame] = []
    try:
        return _load_feeds(store, cust_landing, order_landing, opts, cached)
    finally:
        for df in cached:
            df.unpersist()


def _by_key(landing: DataFrame, typed: DataFrame, source: Source, sat: SatSpec, spec: HashSpec) -> DataFrame:
    """Typed rows staged by key and kept, so that hub, link and satellite need not move them again."""
    staged = staged_by_key(typed, source, sat, [LDTS, sat.hashdiff], small=landing.count() < SMALL_DELIVERY, spec=spec)
    return staged.select(*_STAGED[sat.name]).persist(StorageLevel.MEMORY_AND_DISK)


def _load_feeds(store: VaultStore, cust_landing: DataFrame | None, order_landing: DataFrame | None,
                opts: LoadOptions, cached: list[DataFrame]) -> dict[str, int]:
    """Stage the feeds, adding what it caches to ``cached``, quarantine rejects and load the tables."""
    stage_c = stage_o = None
    if cust_landing is not None:
        flat = flatten_customers(cust_landing).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(flat)
        stage_c = _by_key(cust_landing, flat.where(F.col("REJECT_REASON").isNull()).select(*CUSTOMER_COLUMNS, LDTS, RSRC), CUSTOMER_FEED, SAT_CUSTOMER, opts.spec)
        cached.append(stage_c)
        if opts.quarantine:
            _quarantine(store, flat.where(F.col("REJECT_REASON").isNotNull()), "quarantine_customer",
                        ["FILENAME", "FILE_ROW_SEQ"], opts)
    if order_landing is not None:
        stage_o = _by_key(order_landing, conform_orders(order_landing), ORDER_FEED, SAT_ORDER, opts.spec)
        cached.append(stage_o)
        if opts.quarantine:
            _quarantine(store, order_landing.where(F.col("ldts").isNull()), "quarantine_orders",
                        ["filename", "file_row_seq"], opts)

    return load_staged(store, stage_c, stage_o, opts)


def load_reference(store: VaultStore, nation_feed: DataFrame, region_feed: DataFrame, load_ts: str) -> dict[str, int]:
    """Replace the nation and region reference tables in full."""
    return {
        "ref_nation": store.replace(reference_table(nation_feed, NATION_COLUMNS, load_ts, REFERENCE_SOURCE), "ref_nation"),
        "ref_region": store.replace(reference_table(region_feed, REGION_COLUMNS, load_ts, REFERENCE_SOURCE), "ref_region"),
    }


def table_counts(store: VaultStore, tables=VAULT_TABLES) -> dict[str, int]:
    """Row count of each vault table (0 when absent)."""
    return {t: store.count(t) for t in tables}


def load_staged(
    store: VaultStore,
    stage_c: DataFrame | None,
    stage_o: DataFrame | None,
    opts: LoadOptions | None = None,
) -> dict[str, int]:
    """Load already staged customer and order rows into the vault tables in order."""
    opts = opts or LoadOptions()
    inserted: dict[str, int] = {}

    def run(table: str, build: Callable[[DataFrame | None], DataFrame]) -> None:
        if table in opts.tables:
            inserted[table] = store.append(build(store.read(table)), table, before_commit=opts.before_commit)

    if stage_c is not None:
        run("hub_customer", lambda ex: hub_delta(stage_c, HUB_CUSTOMER, ex))
    if stage_o is not None:
        run("hub_order", lambda ex: hub_delta(stage_o, HUB_ORDER, ex))
        run("link_customer_order", lambda ex: link_delta(stage_o, LINK_CUSTOMER_ORDER, ex))
    if stage_c is not None:
        run("sat_customer_details", lambda ex: sat_delta(stage_c, SAT_CUSTOMER, ex))
    if stage_o is not None:
        run("sat_order_details", lambda ex: sat_delta(stage_o, SAT_ORDER, ex))
        sat_o = store.read("sat_order_details")
        if sat_o is not None:
            run("bv_sat_order", lambda ex: business_sat_delta(sat_o, ex, per_key=opts.bv_per_key))
    return inserted
