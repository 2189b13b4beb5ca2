"""Vault loads driven by a declared mapping.

A ``Source`` says which columns of a table are its business keys, how they are hashed, what its
payload is and which hubs, links and satellites it fills.  Staging and loading follow from that, so
another source is another declaration and no new code.  The customer and order feeds are staged
from such declarations as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import DEFAULT_SPEC, HashSpec, composite_hash_key, hashdiff
from vaultline.model import CUSTOMER_PAYLOAD, CUSTOMER_SOURCE, HUB_CUSTOMER, HUB_ORDER, LDTS, LINK_CUSTOMER_ORDER, ORDER_PAYLOAD, ORDERS_SOURCE, RSRC, SAT_CUSTOMER, SAT_ORDER, HubSpec, LinkSpec, SatSpec
from vaultline.operators.raw_vault import hub_delta, link_delta, sat_delta
from vaultline.plans.store import VaultStore

Target = HubSpec | LinkSpec | SatSpec


@dataclass(frozen=True)
class Source:
    """One source table: hash keys over its business keys, hashdiffs over its payload, and the tables it fills.

    Keys hash their columns in the order given.  Columns keep their type unless ``types`` names
    another one; values are stored and hashed in that type.
    """

    table: str
    record_source: str
    keys: Mapping[str, tuple[str, ...]]
    hashdiffs: Mapping[str, tuple[str, ...]]
    fills: tuple[Target, ...]
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """All source columns that keys and payload use, each once."""
        return list(dict.fromkeys(c for group in (*self.keys.values(), *self.hashdiffs.values()) for c in group))


CUSTOMER_FEED = Source(
    "cust_landing", CUSTOMER_SOURCE,
    keys={"CUSTOMER_HK": ("C_CUSTKEY",)},
    hashdiffs={"CUSTOMER_HASHDIFF": CUSTOMER_PAYLOAD},
    fills=(HUB_CUSTOMER, SAT_CUSTOMER))
ORDER_FEED = Source(
    "order_landing", ORDERS_SOURCE,
    keys={"ORDER_HK": ("O_ORDERKEY",), "CUSTOMER_HK": ("O_CUSTKEY",), "CUSTOMER_ORDER_HK": ("O_ORDERKEY", "O_CUSTKEY")},
    hashdiffs={"ORDER_HASHDIFF": ORDER_PAYLOAD},
    fills=(HUB_ORDER, LINK_CUSTOMER_ORDER, SAT_ORDER))

SUPPLIER_PAYLOAD = ("S_NAME", "S_NATIONKEY", "S_ACCTBAL")
PART_PAYLOAD = ("P_NAME", "P_BRAND", "P_TYPE", "P_SIZE", "P_RETAILPRICE")
ORDER_LINE_PAYLOAD = ("L_QUANTITY", "L_EXTENDEDPRICE", "L_DISCOUNT", "L_TAX", "L_RETURNFLAG", "L_LINESTATUS", "L_SHIPDATE")
AMOUNT = "decimal(12,2)"

# Suppliers, parts and order lines.  An order line links an order, a part and a supplier.
SUPPLY_SOURCES = (
    Source("supplier", "SUPPLIER_SYSTEM",
           keys={"SUPPLIER_HK": ("S_SUPPKEY",)},
           hashdiffs={"SUPPLIER_HASHDIFF": SUPPLIER_PAYLOAD},
           fills=(HubSpec("hub_supplier", "SUPPLIER_HK", "S_SUPPKEY"),
                  SatSpec("sat_supplier", "SUPPLIER_HK", "SUPPLIER_HASHDIFF", SUPPLIER_PAYLOAD)),
           types={"S_ACCTBAL": AMOUNT}),
    Source("part", "PART_SYSTEM",
           keys={"PART_HK": ("P_PARTKEY",)},
           hashdiffs={"PART_HASHDIFF": PART_PAYLOAD},
           fills=(HubSpec("hub_part", "PART_HK", "P_PARTKEY"),
                  SatSpec("sat_part", "PART_HK", "PART_HASHDIFF", PART_PAYLOAD)),
           types={"P_RETAILPRICE": AMOUNT}),
    Source("lineitem", ORDERS_SOURCE,
           keys={"ORDER_HK": ("L_ORDERKEY",), "PART_HK": ("L_PARTKEY",), "SUPPLIER_HK": ("L_SUPPKEY",),
                 "ORDER_LINE_HK": ("L_ORDERKEY", "L_LINENUMBER", "L_PARTKEY", "L_SUPPKEY")},
           hashdiffs={"ORDER_LINE_HASHDIFF": ORDER_LINE_PAYLOAD},
           fills=(HubSpec("hub_order", "ORDER_HK", "L_ORDERKEY"),
                  LinkSpec("link_order_line", "ORDER_LINE_HK", ("ORDER_HK", "PART_HK", "SUPPLIER_HK")),
                  SatSpec("sat_order_line", "ORDER_LINE_HK", "ORDER_LINE_HASHDIFF", ORDER_LINE_PAYLOAD)),
           types={"L_QUANTITY": AMOUNT, "L_EXTENDEDPRICE": AMOUNT, "L_DISCOUNT": AMOUNT, "L_TAX": AMOUNT, "L_SHIPDATE": "date"}),
)


def add_hashes(df: DataFrame, source: Source, spec: HashSpec = DEFAULT_SPEC, *, present: str | None = None) -> DataFrame:
    """Add the source's hash keys and hashdiffs to typed rows, but for the key that is ``present`` already."""
    hashes: dict[str, Column] = {name: composite_hash_key(list(columns), spec) for name, columns in source.keys.items() if name != present}
    hashes |= {name: hashdiff(list(columns), spec) for name, columns in source.hashdiffs.items()}
    return df.withColumns(hashes)


def typed_source(df: DataFrame, source: Source, load_ts: str) -> DataFrame:
    """A source table's keys and payload in their declared types, with load time and record source."""
    return df.select(*(F.col(c).cast(source.types[c]).alias(c) if c in source.types else F.col(c).alias(c) for c in source.columns),
                      F.lit(load_ts).cast("timestamp_ntz").alias(LDTS), F.lit(source.record_source).alias(RSRC))


def stage_source(df: DataFrame, source: Source, load_ts: str, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """A typed source table with load time, record source, hash keys and hashdiffs: one projection."""
    return add_hashes(typed_source(df, source, load_ts), source, spec)


def staged_source(df: DataFrame, source: Source, load_ts: str, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """The staged source, its rows dealt by the satellite's key if no other key can be filled where that one is NULL."""
    from vaultline.plans.staging import staged_by_key

    sat = next((t for t in source.fills if isinstance(t, SatSpec)), None)
    if sat is None or not all(set(columns) <= set(source.keys[sat.pk]) for columns in source.keys.values()):
        return stage_source(df, source, load_ts, spec)
    return staged_by_key(typed_source(df, source, load_ts), source, sat, [LDTS, sat.hashdiff], small=False, spec=spec)


def new_rows(staged: DataFrame, target: Target, existing: DataFrame | None) -> DataFrame:
    """Rows of one target table that the stored table lacks."""
    if isinstance(target, HubSpec):
        return hub_delta(staged, target, existing)
    if isinstance(target, LinkSpec):
        return link_delta(staged, target, existing)
    return sat_delta(staged, target, existing)


def load_sources(store: VaultStore, sources: Iterable[Source], read: Callable[[str], DataFrame], load_ts: str,
                 spec: HashSpec = DEFAULT_SPEC) -> dict[str, int]:
    """Load every source into the tables it fills, creating them as needed; returns rows inserted per table.

    ``read`` gives the table of a name.  Each source is staged once.  A repeat inserts nothing.
    """
    inserted: dict[str, int] = {}
    for source in sources:
        staged = staged_source(read(source.table), source, load_ts, spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for target in source.fills:
                n = store.append(new_rows(staged, target, store.read(target.name)), target.name)
                inserted[target.name] = inserted.get(target.name, 0) + n
        finally:
            staged.unpersist()
    return inserted


def stored_hashes(store: VaultStore, sources: Iterable[Source]) -> DataFrame:
    """TABLE_NAME, HK and HASHDIFF (NULL for hubs and links) of every row in the sources' tables."""
    targets = {t.name: t for s in sources for t in s.fills}
    parts = [store.read(name).select(
        F.lit(name).alias("TABLE_NAME"), F.col(t.pk).alias("HK"),
        (F.col(t.hashdiff) if isinstance(t, SatSpec) else F.lit(None).cast("binary")).alias("HASHDIFF"))
        for name, t in targets.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
