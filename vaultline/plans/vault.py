"""A vault as a set of DataFrames, and builders for it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.model import VAULT_TABLES
from vaultline.operators import pit
from vaultline.plans.load import LoadOptions, load_vault
from vaultline.plans.store import VaultStore, new_store
from vaultline.session import shared_root


@dataclass
class Vault:
    """The six vault tables of the customer/order model."""

    hub_customer: DataFrame
    hub_order: DataFrame
    link_customer_order: DataFrame
    sat_customer_details: DataFrame
    sat_order_details: DataFrame
    bv_sat_order: DataFrame

    @classmethod
    def from_store(cls, store: VaultStore) -> Vault:
        return cls(**{t: store.read(t) for t in VAULT_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def scratch_store(spark: SparkSession, label: str) -> VaultStore:
    """A fresh store below the session's shared checkpoint folder."""
    return new_store(spark, f"{shared_root(spark)}/vaultline", label)


def customer_pit(v: Vault, first: Column, last: Column) -> DataFrame:
    """Customer PIT pointers over the spine days from ``first`` to ``last``."""
    return pit.each_day(customer_pit_spans(v, first, last), "CUSTOMER_HK")


def customer_pit_spans(v: Vault, first: Column, last: Column) -> DataFrame:
    """Customer PIT pointers with one row for all days on which they are the same."""
    return pit.pit_spans(v.hub_customer, "CUSTOMER_HK", {"SAT_CUSTOMER_DETAILS": v.sat_customer_details}, first, last)


_FIRST_LOADS: dict[tuple[str, str], str] = {}


def delivery_id(*tables: DataFrame) -> str:
    """A digest of the files behind ``tables``: their paths, sizes and modification times.

    Only the list of files is read, none of their rows.
    """
    parts = []
    for table in tables:
        files = table.sparkSession.read.format("binaryFile").load(table.inputFiles()).select("path", "length", "modificationTime")
        n, digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        parts.append(f"{n}:{digest}")
    return "/".join(parts)


def first_load_store(spark: SparkSession, cust_landing: DataFrame, order_landing: DataFrame) -> VaultStore:
    """A store holding the first load of both feeds, built once per delivery and session.

    Later calls reuse the stored vault as long as the landing files are the same; once
    files are added or replaced the vault is loaded again.
    """
    key = (shared_root(spark), delivery_id(cust_landing, order_landing))
    root = _FIRST_LOADS.get(key)
    if root is not None:
        store = VaultStore(spark, root)
        if all(store.exists(t) for t in VAULT_TABLES):
            return store
    store = scratch_store(spark, "first-load")
    load_vault(store, cust_landing, order_landing, LoadOptions())
    _FIRST_LOADS[key] = store.root
    return store
