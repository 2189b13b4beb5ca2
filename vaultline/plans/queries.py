"""Named jobs over a delivery folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the landing tables ``cust_landing``, ``order_landing``,
``order_csv_drop``, ``nation_feed`` and ``region_feed`` as Parquet, plus the
typed source tables used by the direct feed.  Jobs that write tables do so in a
fresh store below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import HashSpec, composite_hash_key, hash_key, hashdiff_text, digest
from vaultline.functions.rules import priority_tier
from vaultline.model import (
    CUSTOMER_PAYLOAD,
    HUB_CUSTOMER,
    LDTS,
    LINK_CUSTOMER_ORDER,
    ORDER_PAYLOAD,
    RSRC,
    SAT_CUSTOMER,
    SAT_ORDER,
)
from vaultline.operators import history, marts, pit, quality
from vaultline.operators.business import (
    business_sat_customer as enrich_current_customer,
    business_sat_delta,
    current_business_order,
    current_satellite,
    enrich_with_names,
)
from vaultline.operators.raw_vault import hub_delta, link_delta, sat_delta
from vaultline.plans import checks
from vaultline.plans.mapping import SUPPLY_SOURCES, load_sources, stored_hashes
from vaultline.plans.extra_fields import field_history, unexpected_fields
from vaultline.plans.load import load_reference, load_vault, LoadOptions
from vaultline.plans.staging import (
    accepted_customers,
    add_customer_hashes,
    add_order_hashes,
    stage_customer as _stage_customer,
    stage_orders as _stage_orders,
)
from vaultline.plans.store import VaultStore
from vaultline.plans.vault import Vault, customer_pit, customer_pit_spans, delivery_id, first_load_store, scratch_store
from vaultline.sources import extract
from vaultline.sources.landing import conform_orders, flatten_customers, read_table

# Fixed parameters of the standard jobs.
SPLIT_TS = "2026-04-01 00:00:00"
REFERENCE_TS = "2026-01-05 00:00:00"
FRESHNESS_NOW = "2026-07-01 12:00:00"
SPINE_TODAY = "2026-06-30"
STATE_AT = "2026-03-31 23:59:59.999"
RANGE_FROM, RANGE_TO = "2026-03-01", "2026-03-31"


# -- inputs --------------------------------------------------------------------
def cust_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The customer landing table of ``folder``."""
    return read_table(spark, folder, "cust_landing")


def order_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The orders landing table of ``folder``."""
    return read_table(spark, folder, "order_landing")


def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Valid customer landing records with hash keys and hashdiffs."""
    return _stage_customer(cust_landing(spark, folder))


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order landing rows with hash keys and the hashdiff."""
    return _stage_orders(order_landing(spark, folder))


def vault(spark: SparkSession, folder: str) -> Vault:
    """The first load of both landing feeds, stored once per delivery and session."""
    store = first_load_store(spark, cust_landing(spark, folder), order_landing(spark, folder))
    return Vault.from_store(store)


def names(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The nation and region feeds of ``folder``."""
    return read_table(spark, folder, "nation_feed"), read_table(spark, folder, "region_feed")


def _before(df: DataFrame, ts: str) -> DataFrame:
    """Rows loaded at or before ``ts``."""
    return df.where(F.col(LDTS) <= F.lit(ts).cast("timestamp_ntz"))


# -- landing and staging -----------------------------------------------------------
def customer_json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer landing row typed, with a reject reason; rejects go to quarantine."""
    flat = flatten_customers(cust_landing(spark, folder))
    store = scratch_store(spark, "customer-flatten")
    store.append(flat.where(F.col("REJECT_REASON").isNotNull()), "quarantine_customer")
    return flat


def orders_landing_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders landing rows with the source's types; rows without a load time are left out."""
    return conform_orders(order_landing(spark, folder))


def stage_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer records: typed columns, audit columns, key and hashdiff."""
    return staged_customers(spark, folder)


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order rows: typed columns, audit columns, order/customer/link keys and hashdiff."""
    return staged_orders(spark, folder)


def reference_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the nation and region reference tables; returns the nation table."""
    store = scratch_store(spark, "reference")
    nation, region = names(spark, folder)
    load_reference(store, nation, region, REFERENCE_TS)
    return store.read("ref_nation")


def hash_settings_md5(spark: SparkSession, folder: str) -> DataFrame:
    """Order staging with MD5 digests instead of SHA-1 (same texts and placeholders)."""
    staged = _stage_orders(order_landing(spark, folder), HashSpec(algorithm="md5"))
    return staged.select("O_ORDERKEY", "O_CUSTKEY", LDTS, "ORDER_HK", "CUSTOMER_HK", "CUSTOMER_ORDER_HK", "ORDER_HASHDIFF")


def hash_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer hash key of every distinct customer number found on orders."""
    keys = order_landing(spark, folder).select(F.col("o_custkey").alias("O_CUSTKEY")).distinct()
    return keys.select("O_CUSTKEY", hash_key("O_CUSTKEY").alias("CUSTOMER_HK"))


def composite_hash_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Link key of every distinct (order, customer) pair on orders."""
    pairs = order_landing(spark, folder).select(
        F.col("o_orderkey").alias("O_ORDERKEY"), F.col("o_custkey").alias("O_CUSTKEY")).distinct()
    return pairs.withColumn("CUSTOMER_ORDER_HK", composite_hash_key(["O_ORDERKEY", "O_CUSTKEY"]))


def hashdiff_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order payload with the exact text its hashdiff digests."""
    payloads = conform_orders(order_landing(spark, folder)).select(*ORDER_PAYLOAD).distinct()
    text = hashdiff_text(list(ORDER_PAYLOAD))
    return payloads.select(*ORDER_PAYLOAD, text.alias("HASHDIFF_TEXT")).withColumn(
        "ORDER_HASHDIFF", digest(F.col("HASHDIFF_TEXT")))


def priority_tier_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct priority and price pair with its order tier."""
    pairs = conform_orders(order_landing(spark, folder)).select("O_ORDERPRIORITY", "O_TOTALPRICE").distinct()
    return pairs.withColumn("ORDER_PRIORITY_BUCKET", priority_tier())


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hashdiffs shared by payloads that differ as typed values."""
    s = staged_customers(spark, folder).where(F.col("CUSTOMER_HK").isNotNull())
    per_payload = s.groupBy("CUSTOMER_HASHDIFF", *CUSTOMER_PAYLOAD).agg(F.count(F.lit(1)).alias("_n"))
    g = per_payload.groupBy("CUSTOMER_HASHDIFF").agg(
        F.count(F.lit(1)).cast("bigint").alias("PAYLOADS"), F.sum("_n").cast("bigint").alias("ROWS"))
    return g.where("PAYLOADS >= 2")


# -- raw vault first loads ---------------------------------------------------------
CUSTOMER_TABLES = ("hub_customer", "sat_customer_details")


def _first_load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Create one vault table by a first load of its feed into a fresh store; returns it."""
    store = scratch_store(spark, table)
    if table in CUSTOMER_TABLES:
        cust, orders = cust_landing(spark, folder), None
    else:
        cust, orders = None, order_landing(spark, folder)
    # The business satellite is derived from the stored order satellite, so both are loaded.
    tables = ("sat_order_details", "bv_sat_order") if table == "bv_sat_order" else (table,)
    load_vault(store, cust, orders, LoadOptions(tables=tables))
    return store.read(table)


def hub_customer(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the customer hub, stored and read back."""
    return _first_load_table(spark, folder, "hub_customer")


def hub_order(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the order hub, stored and read back."""
    return _first_load_table(spark, folder, "hub_order")


def link_customer_order(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the customer-order link, stored and read back."""
    return _first_load_table(spark, folder, "link_customer_order")


def sat_customer(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the customer details satellite, stored and read back."""
    return _first_load_table(spark, folder, "sat_customer_details")


def sat_order(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the order details satellite, stored and read back."""
    return _first_load_table(spark, folder, "sat_order_details")


def business_sat_order(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the business order satellite (every version with its tier)."""
    return _first_load_table(spark, folder, "bv_sat_order")


# -- later loads against a stored state ------------------------------------------
def _later_load(spark: SparkSession, folder: str, table: str, build) -> DataFrame:
    """Store ``table`` from rows loaded up to the split time, append ``build`` of the
    stored table, and return the rows appended."""
    store = scratch_store(spark, f"later-{table}")
    staged = staged_customers(spark, folder) if table in ("hub_customer", "sat_customer_details") \
        else staged_orders(spark, folder)
    store.append(build(_before(staged, SPLIT_TS), None), table)
    store.append(build(staged, store.read(table)), table)
    out = store.read_last_batch(table)
    if out is None:
        out = spark.createDataFrame([], store.read(table).schema)
    return out


def hub_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Customer hub rows a later load inserts over a hub stored from rows up to the split time."""
    return _later_load(spark, folder, "hub_customer", lambda s, ex: hub_delta(s, HUB_CUSTOMER, ex))


def link_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows a later load inserts over a link stored from rows up to the split time."""
    return _later_load(spark, folder, "link_customer_order", lambda s, ex: link_delta(s, LINK_CUSTOMER_ORDER, ex))


def sat_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Customer satellite rows a later load inserts over a satellite stored up to the split time."""
    return _later_load(spark, folder, "sat_customer_details", lambda s, ex: sat_delta(s, SAT_CUSTOMER, ex))


def sat_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of a later customer-satellite load without the load-time filter."""
    staged = staged_customers(spark, folder)
    stored = sat_delta(_before(staged, SPLIT_TS), SAT_CUSTOMER)
    store = scratch_store(spark, "sat-unfiltered")
    store.append(stored, SAT_CUSTOMER.name)
    return sat_delta(staged, SAT_CUSTOMER, store.read(SAT_CUSTOMER.name), source_filter=False)


def newer_than_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer records of new keys or later than their key's latest stored version."""
    staged = staged_customers(spark, folder).where(F.col("CUSTOMER_HK").isNotNull())
    store = scratch_store(spark, "newer-than-stored")
    store.append(sat_delta(_before(staged, SPLIT_TS), SAT_CUSTOMER), SAT_CUSTOMER.name)
    joined = history.newer_than_stored(staged, store.read(SAT_CUSTOMER.name), "CUSTOMER_HK", LDTS, "CUSTOMER_HASHDIFF")
    return joined.select("CUSTOMER_HK", LDTS, "CUSTOMER_HASHDIFF", "STORED_LDTS", "STORED_HASHDIFF")


def _bv_split_store(spark: SparkSession, folder: str):
    """A store holding the order satellite and business satellite loaded up to the split time."""
    ol = order_landing(spark, folder)
    store = scratch_store(spark, "bv-split")
    early = ol.where(F.col("ldts") <= F.lit(SPLIT_TS).cast("timestamp_ntz"))
    load_vault(store, None, early, LoadOptions(tables=("sat_order_details", "bv_sat_order"), quarantine=False))
    full_sat = sat_delta(_stage_orders(ol), SAT_ORDER)
    return store, full_sat


def high_water_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Order satellite rows above the stored business satellite's table-wide high-water mark."""
    store, full_sat = _bv_split_store(spark, folder)
    rows = history.after_high_water(full_sat, store.read("bv_sat_order"), LDTS)
    return rows.select("ORDER_HK", LDTS, "ORDER_HASHDIFF")


def business_sat_order_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Business satellite rows a per-key later load inserts (newer than each order's stored rows)."""
    store, full_sat = _bv_split_store(spark, folder)
    delta = business_sat_delta(full_sat, store.read("bv_sat_order"), per_key=True)
    store.append(delta, "bv_sat_order")
    out = store.read_last_batch("bv_sat_order")
    return out if out is not None else spark.createDataFrame([], store.read("bv_sat_order").schema)


# -- history operators -----------------------------------------------------------
def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer key's earliest staged record, whole row."""
    s = staged_customers(spark, folder).where(F.col("CUSTOMER_HK").isNotNull())
    return history.first_seen(s, "CUSTOMER_HK", [LDTS, "CUSTOMER_HASHDIFF", RSRC, *["C_CUSTKEY", *CUSTOMER_PAYLOAD]])


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest satellite version."""
    sat = vault(spark, folder).sat_customer_details
    return history.current_rows(sat, "CUSTOMER_HK", [LDTS, "CUSTOMER_HASHDIFF"])


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's status transitions across its staged records."""
    s = staged_orders(spark, folder).where(F.col("ORDER_HK").isNotNull())
    compared = F.coalesce(F.upper(F.trim("O_ORDERSTATUS")), F.lit("")).alias("text")
    s = s.select("ORDER_HK", "O_ORDERKEY", LDTS, "ORDER_HASHDIFF", RSRC, F.struct("O_ORDERSTATUS", compared).alias("_status"))
    s = history.neighbour_value(s, "ORDER_HK", [LDTS, "ORDER_HASHDIFF", RSRC], "_status", "_prev")
    return s.where(F.col("_prev").isNull() | (F.col("_prev.text") != F.col("_status.text"))).select(
        "ORDER_HK", "O_ORDERKEY", LDTS, F.col("_prev.O_ORDERSTATUS").alias("PREV_STATUS"), "_status.O_ORDERSTATUS")


# -- extracts ------------------------------------------------------------------
def first_n_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All typed order rows of the ten lowest order keys."""
    return extract.first_n(conform_orders(order_landing(spark, folder)), "O_ORDERKEY", 10)


def key_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys ranked 101 to 200 in key order, with their rank."""
    return extract.key_slice(conform_orders(order_landing(spark, folder)), "O_ORDERKEY", 2, 100)


def keyset_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 order keys following the highest key of the first page."""
    typed = conform_orders(order_landing(spark, folder))
    after = extract.key_slice(typed, "O_ORDERKEY", 1, 100).agg(F.max("O_ORDERKEY")).scalar()
    return extract.next_batch(typed, "O_ORDERKEY", after, 100)


# -- business vault and marts ------------------------------------------------------
def business_sat_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current version with nation and region names."""
    nation, region = names(spark, folder)
    return enrich_current_customer(vault(spark, folder).sat_customer_details, nation, region)


def _marts(spark: SparkSession, folder: str, order_columns: Sequence[str] = marts.DIM_ORDER_COLUMNS):
    """The one-pass vault with its customer dimension, order dimension (the columns asked for) and fact."""
    v = vault(spark, folder)
    nation, region = names(spark, folder)
    bvc = enrich_current_customer(v.sat_customer_details, nation, region)
    dc = marts.dim_customer(v.hub_customer, bvc)
    do = marts.dim_order(v.hub_order, v.bv_sat_order, order_columns)
    fct = marts.fct_customer_order(v.link_customer_order, v.hub_customer, v.hub_order)
    return v, dc, do, fct


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: current attributes of every hub customer."""
    return _marts(spark, folder)[1]


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order dimension: latest business-satellite version of every hub order."""
    return _marts(spark, folder)[2]


def fct_customer_order(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-order fact: link rows as business keys."""
    return _marts(spark, folder)[3]


def report_over(v: Vault, nation: DataFrame, region: DataFrame) -> DataFrame:
    """The region/nation/tier report over a vault, joined on hash keys."""
    bvc = enrich_current_customer(v.sat_customer_details, nation, region, ["CUSTOMER_HK", "REGION_NAME", "NATION_NAME"])
    cust = v.hub_customer.select("CUSTOMER_HK").join(bvc, "CUSTOMER_HK")
    versions = v.bv_sat_order.select("ORDER_HK", LDTS, "ORDER_HASHDIFF", "ORDER_PRIORITY_BUCKET")
    tiers = v.hub_order.select("ORDER_HK").join(
        current_business_order(versions).select("ORDER_HK", "ORDER_PRIORITY_BUCKET"), "ORDER_HK")
    return marts.orders_by_region_tier_keyed(v.link_customer_order, cust, tiers)


def orders_by_region_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: fact rows by customer region, nation and order tier."""
    nation, region = names(spark, folder)
    return report_over(vault(spark, folder), nation, region)


def reassigned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders linked to two or more customers."""
    v = vault(spark, folder)
    g = v.link_customer_order.groupBy("ORDER_HK").agg(
        F.count(F.lit(1)).cast("bigint").alias("CUSTOMERS"),
        F.min(LDTS).alias("FIRST_LINKED"), F.max(LDTS).alias("LAST_LINKED")).where("CUSTOMERS >= 2")
    return g.join(v.hub_order, "ORDER_HK").select(
        F.col("O_ORDERKEY").alias("ORDER_ID"), "CUSTOMERS", "FIRST_LINKED", "LAST_LINKED")


def tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Business-satellite versions whose tier differs from the order's previous version."""
    bv = vault(spark, folder).bv_sat_order.select("ORDER_HK", LDTS, "ORDER_HASHDIFF", "ORDER_PRIORITY_BUCKET")
    s = history.neighbour_value(bv, "ORDER_HK", [LDTS, "ORDER_HASHDIFF"], "ORDER_PRIORITY_BUCKET", "PREV_BUCKET")
    return s.where(F.col("PREV_BUCKET") != F.col("ORDER_PRIORITY_BUCKET")).select(
        "ORDER_HK", LDTS, "PREV_BUCKET", "ORDER_PRIORITY_BUCKET")


def customer_history_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Validity period of every customer satellite version."""
    sat = vault(spark, folder).sat_customer_details.select("CUSTOMER_HK", "CUSTOMER_HASHDIFF", LDTS)
    nxt = history.neighbour_value(sat, "CUSTOMER_HK", [LDTS, "CUSTOMER_HASHDIFF"], LDTS, "VALID_TO", following=True)
    return nxt.select("CUSTOMER_HK", "CUSTOMER_HASHDIFF", F.col(LDTS).alias("VALID_FROM"), "VALID_TO") \
        .withColumn("IS_CURRENT", F.col("VALID_TO").isNull())


def satellite_reversions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that return to a hashdiff the key already had (an aggregate per pair)."""
    sat = vault(spark, folder).sat_customer_details
    first = sat.groupBy("CUSTOMER_HK", "CUSTOMER_HASHDIFF").agg(
        F.min(F.struct(LDTS, "CUSTOMER_HASHDIFF")).alias("_first"))
    j = sat.join(first, ["CUSTOMER_HK", "CUSTOMER_HASHDIFF"])
    return j.where(F.col(LDTS) != F.col(f"_first.{LDTS}")).select(
        "CUSTOMER_HK", LDTS, "CUSTOMER_HASHDIFF", F.col(f"_first.{LDTS}").alias("FIRST_LDTS"))


def orphan_link_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers referenced by links but absent from the customer hub."""
    v = vault(spark, folder)
    orph = quality.orphans(v.link_customer_order, "CUSTOMER_HK", v.hub_customer, "CUSTOMER_HK")
    g = orph.groupBy("CUSTOMER_HK").agg(F.count(F.lit(1)).cast("bigint").alias("LINKS"), F.min(LDTS).alias("FIRST_LINKED"))
    # Customer numbers behind the orphan keys, from the order stage (one per key).
    nums = staged_orders(spark, folder).where(F.col("CUSTOMER_HK").isNotNull()).groupBy("CUSTOMER_HK").agg(
        F.min("O_CUSTKEY").alias("O_CUSTKEY"))
    return g.join(nums, "CUSTOMER_HK", "left").select("CUSTOMER_HK", "O_CUSTKEY", "LINKS", "FIRST_LINKED")


def customer_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of satellite versions per customer."""
    sat = vault(spark, folder).sat_customer_details
    per_key = sat.groupBy("CUSTOMER_HK").agg(F.count(F.lit(1)).alias("VERSIONS"))
    g = per_key.groupBy("VERSIONS").agg(F.count(F.lit(1)).cast("bigint").alias("CUSTOMERS"))
    total = per_key.agg(F.count(F.lit(1))).scalar()
    return g.select(F.col("VERSIONS").cast("bigint"), "CUSTOMERS",
                    (F.col("CUSTOMERS") / total).cast("double").alias("SHARE"))


def vault_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Vault rows per table and load day."""
    v = vault(spark, folder)
    parts = [
        v.table(t).groupBy(F.to_date(LDTS).alias("LOAD_DAY")).agg(F.count(F.lit(1)).cast("bigint").alias("ROWS"))
        .select(F.lit(t).alias("TABLE_NAME"), "LOAD_DAY", "ROWS")
        for t in ("hub_customer", "hub_order", "link_customer_order", "sat_customer_details", "sat_order_details", "bv_sat_order")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- point in time -------------------------------------------------------------
def as_of_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily as-of spine, stored by replacing the spine table."""
    sat = vault(spark, folder).sat_customer_details
    store = scratch_store(spark, "as-of-dates")
    store.replace(pit.as_of_dates(sat, SPINE_TODAY), "as_of_dates")
    return store.read("as_of_dates")


def pit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every hub customer key with every spine day."""
    v = vault(spark, folder)
    first, last = pit.spine_bounds(v.sat_customer_details, SPINE_TODAY)
    return pit.pit_grid(v.hub_customer, "CUSTOMER_HK", first, last)


def pit_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time customer pointers over the whole spine, stored by replacement."""
    v = vault(spark, folder)
    first, last = pit.spine_bounds(v.sat_customer_details, SPINE_TODAY)
    store = scratch_store(spark, "pit-customer")
    store.replace(customer_pit(v, first, last), "pit_customer")
    return store.read("pit_customer")


def pit_customer_range(spark: SparkSession, folder: str) -> DataFrame:
    """PIT pointers for the days of a chosen range that fall inside the spine."""
    v = vault(spark, folder)
    first, last = pit.spine_bounds(v.sat_customer_details, SPINE_TODAY)
    lo = F.greatest(first, F.lit(RANGE_FROM).cast("date"))
    hi = F.least(last, F.lit(RANGE_TO).cast("date"))
    return customer_pit(v, lo, hi)


def _customer_state_at(v: Vault, at: str) -> DataFrame:
    """Customer attributes as of ``at`` (an as-of time) through PIT pointers of that day."""
    first, last = pit.spine_bounds(v.sat_customer_details, SPINE_TODAY)
    day = F.to_date(F.lit(at).cast("timestamp_ntz"))
    lo, hi = F.greatest(first, day), F.least(last, day)
    rows = customer_pit(v, lo, hi)
    return pit.state_as_of(rows, v.sat_customer_details, "CUSTOMER_HK", "CUSTOMER_HASHDIFF", "SAT_CUSTOMER_DETAILS")


def state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every hub customer's attributes as of the chosen as-of time, through PIT pointers."""
    v = vault(spark, folder)
    st = _customer_state_at(v, STATE_AT).drop("AS_OF_DATE", "SAT_CUSTOMER_DETAILS_PK", "SAT_CUSTOMER_DETAILS_LDTS")
    return v.hub_customer.select("CUSTOMER_HK", "C_CUSTKEY").join(st, "CUSTOMER_HK", "left").select(
        "CUSTOMER_HK", "C_CUSTKEY", *CUSTOMER_PAYLOAD, LDTS)


def dim_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension on every spine day, from PIT pointers by equi-joins.

    Pointers that stay the same for many days are looked up once and become days last.
    """
    v = vault(spark, folder)
    nation, region = names(spark, folder)
    first, last = pit.spine_bounds(v.sat_customer_details, SPINE_TODAY)
    rows = customer_pit_spans(v, first, last).where(F.col("SAT_CUSTOMER_DETAILS_LDTS").isNotNull())
    st = pit.state_as_of(rows, v.sat_customer_details, "CUSTOMER_HK", "CUSTOMER_HASHDIFF", "SAT_CUSTOMER_DETAILS")
    st = enrich_with_names(st, "C_NATIONKEY", nation, region)
    # As many tasks as the days need, which are far more rows than those that are dealt here.
    st = st.repartition(pit.pit_partitions(v.hub_customer, first, last), "CUSTOMER_HK")
    st = st.join(v.hub_customer.select("CUSTOMER_HK", F.col("C_CUSTKEY").alias("CUSTOMER_ID")), "CUSTOMER_HK")
    return pit.each_day(st, "CUSTOMER_HK").select("CUSTOMER_ID", "AS_OF_DATE", "C_NAME", "C_ADDRESS", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT",
                     "C_COMMENT", "NATION_NAME", "REGION_NAME",
                     F.col("SAT_CUSTOMER_DETAILS_LDTS").alias("EFFECTIVE_DTS"))


def orders_by_region_tier_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report as the vault stood at a past as-of time."""
    v = vault(spark, folder)
    nation, region = names(spark, folder)
    at = F.lit(STATE_AT).cast("timestamp_ntz")
    st = _customer_state_at(v, STATE_AT).where(F.col("SAT_CUSTOMER_DETAILS_LDTS").isNotNull())
    cust = enrich_with_names(st, "C_NATIONKEY", nation, region).select("CUSTOMER_HK", "REGION_NAME", "NATION_NAME")
    cust = cust.join(v.hub_customer.select("CUSTOMER_HK"), "CUSTOMER_HK")
    tiers = current_business_order(v.bv_sat_order.where(F.col(LDTS) <= at)).select("ORDER_HK", "ORDER_PRIORITY_BUCKET")
    tiers = tiers.join(v.hub_order.select("ORDER_HK"), "ORDER_HK")
    link = v.link_customer_order.where(F.col(LDTS) <= at)
    return marts.orders_by_region_tier_keyed(link, cust, tiers)


def _order_pit(v: Vault) -> DataFrame:
    """Order PIT with pointers into the order satellite and the business satellite."""
    first, last = pit.spine_bounds(v.sat_order_details, SPINE_TODAY)
    return pit.pit(v.hub_order, "ORDER_HK",
                   {"SAT_ORDER_DETAILS": v.sat_order_details, "BV_SAT_ORDER": v.bv_sat_order}, first, last)


def pit_order_two_sats(spark: SparkSession, folder: str) -> DataFrame:
    """Order PIT with two pointer pairs, stored by replacement."""
    v = vault(spark, folder)
    store = scratch_store(spark, "pit-order")
    store.replace(_order_pit(v), "pit_order")
    return store.read("pit_order")


def tier_counts_by_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per tier on every as-of day.

    An order enters its tier on the first day that sees a version and leaves it when the next
    version takes over, so the trend is a running total of entries less exits; orders are
    never multiplied by days.
    """
    v = vault(spark, folder)
    first, last = pit.spine_bounds(v.sat_order_details, SPINE_TODAY)
    day = F.greatest(pit.first_as_of_day(F.col(LDTS)), first).alias("_d")
    latest = F.max(F.struct(LDTS, "ORDER_HASHDIFF", "ORDER_PRIORITY_BUCKET")).alias("_v")
    versions = v.bv_sat_order.select("*", day).where(F.col("_d") <= last).groupBy("ORDER_HK", "_d").agg(latest)
    until = F.lead("_d").over(Window.partitionBy("ORDER_HK").orderBy("_d"))  # one row per order and day at most
    spans = versions.select(F.col("_v.ORDER_PRIORITY_BUCKET").alias("ORDER_PRIORITY_BUCKET"), "_d", until.alias("_end"))
    moves = spans.select("ORDER_PRIORITY_BUCKET", F.inline(F.array(
        F.struct(F.col("_d").alias("_day"), F.lit(1).alias("_n")), F.struct(F.col("_end").alias("_day"), F.lit(-1).alias("_n")))))
    daily = moves.where(F.col("_day").isNotNull()).groupBy("ORDER_PRIORITY_BUCKET", "_day").agg(F.sum("_n").alias("_n"))
    w = Window.partitionBy("ORDER_PRIORITY_BUCKET").orderBy("_day")
    steps = daily.select("ORDER_PRIORITY_BUCKET", "_day", F.sum("_n").over(w).alias("ORDERS"),
                         F.coalesce(F.date_sub(F.lead("_day").over(w), 1), last).alias("_until"))
    return steps.where("ORDERS > 0").select(
        F.explode(F.sequence("_day", "_until")).alias("_day"), "ORDER_PRIORITY_BUCKET", "ORDERS").select(
        pit.end_of_day(F.col("_day")).alias("AS_OF_DATE"), "ORDER_PRIORITY_BUCKET", F.col("ORDERS").cast("bigint"))


# -- checks ----------------------------------------------------------------------
def _union(parts: list[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated in columns that must be unique."""
    v, dc, do, _ = _marts(spark, folder, ["ORDER_ID"])
    return checks.unique_columns(v, dc, do, order_landing(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of columns that must be filled, zeros included."""
    return checks.filled_columns(vault(spark, folder))


_PIT_STORES: dict[str, str] = {}


def _pit_table(spark: SparkSession, folder: str, v: Vault) -> DataFrame:
    """The customer PIT over the one-pass vault of ``folder``, stored once per delivery and session."""
    source = delivery_id(cust_landing(spark, folder), order_landing(spark, folder))
    root = _PIT_STORES.get(source)
    if root is not None:
        stored = VaultStore(spark, root).read("pit_customer")
        if stored is not None:
            return stored
    first, last = pit.spine_bounds(v.sat_customer_details, SPINE_TODAY)
    store = scratch_store(spark, "pit-check")
    store.replace(customer_pit(v, first, last), "pit_customer")
    _PIT_STORES[source] = store.root
    return store.read("pit_customer")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows without a parent, per checked relationship."""
    v = vault(spark, folder)
    return checks.parents(v, _pit_table(spark, folder, v))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside accepted lists, with counts."""
    return checks.listed_values(_marts(spark, folder, ["ORDER_PRIORITY_BUCKET"])[2], order_landing(spark, folder))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated combinations where the grain must be unique."""
    v = vault(spark, folder)
    return checks.grains(v, _pit_table(spark, folder, v))


def check_tier1_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Business-satellite rows labelled Tier-1 that break the Tier-1 rule."""
    return checks.tier1_rule(vault(spark, folder))


def duplicate_hashdiffs(spark: SparkSession, folder: str) -> DataFrame:
    """(key, hashdiff) pairs stored more than once in either satellite."""
    return checks.repeated_versions(vault(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load time and age of each landing table, with a warning past 24 hours."""
    return checks.feed_ages(cust_landing(spark, folder), order_landing(spark, folder), FRESHNESS_NOW)


def check_suite(spark: SparkSession, folder: str, *, fail_on_error: bool = False) -> DataFrame:
    """Run all checks over the vault of ``folder`` and store one status per check.

    With ``fail_on_error`` a 'fail' status then raises CheckFailed.
    """
    v, dc, do, _ = _marts(spark, folder, ["ORDER_ID", "ORDER_PRIORITY_BUCKET"])
    suite = checks.run_suite(v, dc, do, _pit_table(spark, folder, v), cust_landing(spark, folder), order_landing(spark, folder), FRESHNESS_NOW)
    store = scratch_store(spark, "check-suite")
    store.append(suite, checks.RESULTS_TABLE)
    results = store.read(checks.RESULTS_TABLE)
    if fail_on_error:
        checks.raise_for_failures(results)
    return results


# -- load jobs -----------------------------------------------------------------------

VAULT_TABLE_ORDER = ["hub_customer", "hub_order", "link_customer_order", "sat_customer_details",
                     "sat_order_details", "bv_sat_order"]


# -- landing monitoring ------------------------------------------------------------
def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file of both feeds: rows, rejected rows, distinct keys, exact repeats."""
    def summary(raw: DataFrame, feed: str, typed: DataFrame, key: str, rejected: F.Column) -> DataFrame:
        # Whole rows are compared through a SHA-256 of their JSON form, so only 32 bytes per
        # row are shuffled instead of long JSON and comment texts.
        exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns]), exact), 256)
        per_row = raw.groupBy("filename", digest.alias("_row")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("ldts").alias("ldts"))
        whole = per_row.groupBy("filename").agg(
            F.sum("_n").cast("bigint").alias("ROWS"), F.count(F.lit(1)).cast("bigint").alias("_distinct"),
            F.min("ldts").alias("FIRST_LDTS"), F.max("ldts").alias("LAST_LDTS"))
        keys = typed.groupBy(F.col("FILENAME").alias("filename")).agg(
            F.count_if(rejected).cast("bigint").alias("REJECTED"),
            F.count_distinct(F.when(~rejected, F.col(key))).cast("bigint").alias("DISTINCT_KEYS"))
        j = whole.join(keys, "filename", "left")
        return j.select(F.lit(feed).alias("FEED"), F.col("filename").alias("FILENAME"), "ROWS",
                        F.coalesce("REJECTED", F.lit(0)).cast("bigint").alias("REJECTED"),
                        F.coalesce("DISTINCT_KEYS", F.lit(0)).cast("bigint").alias("DISTINCT_KEYS"),
                        (F.col("ROWS") - F.col("_distinct")).cast("bigint").alias("REPEATED_ROWS"),
                        "FIRST_LDTS", "LAST_LDTS")

    cl, ol = cust_landing(spark, folder), order_landing(spark, folder)
    cflat = flatten_customers(cl)
    otyped = ol.select(F.col("filename").alias("FILENAME"), F.col("o_orderkey").alias("O_ORDERKEY"), "ldts")
    return summary(cl, "customer", cflat, "C_CUSTKEY", F.col("REJECT_REASON").isNotNull()).unionByName(
        summary(ol, "orders", otyped, "O_ORDERKEY", F.col("ldts").isNull()))


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Business records staged more than once with the same payload, per feed and key."""
    def dups(staged: DataFrame, feed: str, hk: str, hd: str) -> DataFrame:
        g = staged.where(F.col(hk).isNotNull()).groupBy(hk, hd).agg(
            F.count(F.lit(1)).cast("bigint").alias("N"), F.count_distinct(LDTS).cast("bigint").alias("LOADS"))
        return g.where("N > 1").select(F.lit(feed).alias("FEED"), F.col(hk).alias("HK"), F.col(hd).alias("HASHDIFF"), "N", "LOADS")

    return dups(staged_customers(spark, folder), "customer", "CUSTOMER_HK", "CUSTOMER_HASHDIFF").unionByName(
        dups(staged_orders(spark, folder), "orders", "ORDER_HK", "ORDER_HASHDIFF"))


EXPECTED_CUSTOMER_FIELDS = ("C_CUSTKEY", "C_NAME", "C_ADDRESS", "C_NATIONKEY", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT", "C_COMMENT")


def json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Unexpected top-level JSON field names in the customer feed, and unparseable rows."""
    cl = cust_landing(spark, folder).select("raw_json", "ldts")
    # A record that staging cannot parse counts as unparseable here too.
    keyed = cl.withColumn("_keys", F.when(F.try_parse_json("raw_json").isNotNull(), F.json_object_keys("raw_json")))
    fields = keyed.where(F.col("_keys").isNotNull()).select(
        F.explode(F.array_distinct("_keys")).alias("FIELD_NAME"), "ldts").where(
        ~F.col("FIELD_NAME").isin(*EXPECTED_CUSTOMER_FIELDS))
    bad = keyed.where(F.col("_keys").isNull()).select(F.lit("<unparseable>").alias("FIELD_NAME"), "ldts")
    agg = [F.count(F.lit(1)).cast("bigint").alias("ROWS"), F.min("ldts").alias("FIRST_LDTS"), F.max("ldts").alias("LAST_LDTS")]
    unparseable = bad.agg(*agg).select(F.lit("<unparseable>").alias("FIELD_NAME"), "ROWS", "FIRST_LDTS", "LAST_LDTS")
    return fields.groupBy("FIELD_NAME").agg(*agg).unionByName(unparseable)


def sat_customer_extra_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Create the satellite of customer fields outside the fixed schema and load their history."""
    store = scratch_store(spark, "extra-fields")
    fields = unexpected_fields(cust_landing(spark, folder), EXPECTED_CUSTOMER_FIELDS)
    store.append(field_history(fields), "sat_customer_extra_fields")
    return store.read("sat_customer_extra_fields")


def approx_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per load day (relative error 1%)."""
    s = staged_customers(spark, folder).where(F.col("CUSTOMER_HK").isNotNull())
    return s.groupBy(F.to_date(LDTS).alias("LOAD_DAY")).agg(
        F.approx_count_distinct("CUSTOMER_HK", 0.01).cast("bigint").alias("APPROX_CUSTOMERS"))


def approx_price_quantiles_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile price per tier from a mergeable quantile sketch."""
    do = dim_order(spark, folder).where(F.col("O_TOTALPRICE").isNotNull())
    price = F.col("O_TOTALPRICE").cast("double")
    return do.groupBy("ORDER_PRIORITY_BUCKET").agg(
        F.count(F.lit(1)).cast("bigint").alias("N"),
        F.percentile_approx(price, 0.5, 10000).alias("P50"),
        F.percentile_approx(price, 0.9, 10000).alias("P90"))


# -- direct feed and other change feeds ---------------------------------------------
DIRECT_LOAD_TS = "2024-02-01 00:00:00"


def direct_feed_stages(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stage the typed customer and orders source tables at one load time."""
    from vaultline.plans.staging import stage_direct

    return stage_direct(read_table(spark, folder, "customer"), read_table(spark, folder, "orders"), DIRECT_LOAD_TS)


def direct_feed_vault(spark: SparkSession, folder: str) -> Vault:
    """The vault loaded from the typed source tables at one load time."""
    from vaultline.plans.load import load_staged

    sc, so = direct_feed_stages(spark, folder)
    store = scratch_store(spark, "direct-feed")
    load_staged(store, sc, so)
    return Vault.from_store(store)


def direct_feed_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Vault table sizes after a direct-feed load."""
    v = direct_feed_vault(spark, folder)
    rows = [(t, v.table(t).count()) for t in VAULT_TABLE_ORDER]
    return spark.createDataFrame(rows, "TABLE_NAME string, ROWS bigint")


def direct_feed_orders_by_region_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report over the direct-feed vault."""
    v = direct_feed_vault(spark, folder)
    return report_over(v, read_table(spark, folder, "nation"), read_table(spark, folder, "region"))


def spec_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hubs, a three-parent link and satellites of suppliers, parts and order lines, from their declared mapping."""
    store = scratch_store(spark, "supply-vault")
    load_sources(store, SUPPLY_SOURCES, lambda table: read_table(spark, folder, table), DIRECT_LOAD_TS)
    return stored_hashes(store, SUPPLY_SOURCES)


EVENTS_TODAY = "2024-01-30"


def events_change_feed_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Hub, satellite and daily PIT of an event stream used as a change feed; their sizes."""
    from vaultline.plans.staging import stage_events, EVENTS_HUB, EVENTS_SAT

    staged = stage_events(read_table(spark, folder, "events"))
    store = scratch_store(spark, "events-vault")
    store.append(hub_delta(staged, EVENTS_HUB), EVENTS_HUB.name)
    store.append(sat_delta(staged, EVENTS_SAT), EVENTS_SAT.name)
    hub, sat = store.read(EVENTS_HUB.name), store.read(EVENTS_SAT.name)
    first, last = pit.spine_bounds(sat, EVENTS_TODAY)
    store.replace(pit.pit(hub, EVENTS_HUB.pk, {"SAT_USER_EVENTS": sat}, first, last), "pit_user")
    p = store.read("pit_user")
    pairs = quality.repeated_pairs(sat, EVENTS_SAT.pk, EVENTS_SAT.hashdiff, EVENTS_SAT.name)
    return hub.agg(F.count(F.lit(1)).cast("bigint").alias("HUB_ROWS")).select(
        "HUB_ROWS",
        sat.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("SAT_ROWS"),
        pairs.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("REPEATED_PAIRS"),
        p.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("PIT_ROWS"),
        p.agg(F.count_if(F.col("SAT_USER_EVENTS_LDTS").isNull()).cast("bigint")).scalar().alias("PIT_NULL_POINTERS"),
    )


def upstream_hash_match(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hub keys with the digests another warehouse publishes for the same business keys.

    One row per hub: keys on both sides whose digests agree (MATCHED, letter case aside) or
    differ (MISMATCHED), keys published without a digest (NO_DIGEST), hub keys that are not
    published (NOT_PUBLISHED) and published keys that the hub lacks (NOT_LANDED).
    """
    v = vault(spark, folder)
    parts = []
    for table, pk, nk, feed in (("hub_customer", "CUSTOMER_HK", "C_CUSTKEY", "upstream_digests_customer"),
                                ("hub_order", "ORDER_HK", "O_ORDERKEY", "upstream_digests_order")):
        published = read_table(spark, folder, feed)
        published = published.select(F.col(nk.lower()).cast("decimal(38,0)").alias("_key"), F.lower("digest").alias("_digest"),
                                     F.lit(True).alias("_published"))
        hub = v.table(table).select(F.col(nk).cast("decimal(38,0)").alias("_key"), F.lower(F.hex(pk)).alias("_hk"))
        both = hub.join(published, "_key", "full")
        outcome = F.when(F.col("_hk").isNull(), "NOT_LANDED").when(F.col("_published").isNull(), "NOT_PUBLISHED").when(
            F.col("_digest").isNull(), "NO_DIGEST").when(F.col("_digest") == F.col("_hk"), "MATCHED").otherwise("MISMATCHED")
        parts.append(both.select(outcome.alias("_outcome")).agg(*[
            F.count_if(F.col("_outcome") == o).cast("bigint").alias(o)
            for o in ("MATCHED", "MISMATCHED", "NO_DIGEST", "NOT_PUBLISHED", "NOT_LANDED")]).select(
            F.lit(table).alias("TABLE_NAME"), "*"))
    return _union(parts)


def order_owner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer each order belonged to, and from when until when.

    The link only records that an order and a customer were seen together; this follows the
    order's staged records, so a return to an earlier customer opens a new period.
    """
    s = staged_orders(spark, folder).where(F.col("O_ORDERKEY").isNotNull() & F.col("O_CUSTKEY").isNotNull())
    # Dealt by order once: repeats, moves and periods are then found where the rows are.
    s = s.select("O_ORDERKEY", "O_CUSTKEY", LDTS).repartition("O_ORDERKEY").distinct()
    order = [LDTS, "O_CUSTKEY"]
    moved = history.neighbour_value(s, "O_ORDERKEY", order, "O_CUSTKEY", "_prev").where(
        ~F.col("O_CUSTKEY").eqNullSafe(F.col("_prev"))).drop("_prev")
    periods = history.neighbour_value(moved, "O_ORDERKEY", order, LDTS, "VALID_TO", following=True)
    return periods.select(F.col("O_ORDERKEY").alias("ORDER_ID"), F.col("O_CUSTKEY").alias("CUSTOMER_ID"),
                          F.col(LDTS).alias("VALID_FROM"), "VALID_TO", F.col("VALID_TO").isNull().alias("IS_CURRENT"))


def revenue_by_nation_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value by nation and order month, each order once for its present customer."""
    v = vault(spark, folder)
    places = ["REGION_NAME", "NATION_NAME"]
    dc = marts.dim_customer(v.hub_customer, enrich_current_customer(v.sat_customer_details, *names(spark, folder), ["CUSTOMER_HK", *places]),
                            ["CUSTOMER_ID", *places])
    do = marts.dim_order(v.hub_order, v.bv_sat_order, ["ORDER_ID", "O_ORDERDATE", "O_TOTALPRICE"])
    owner = order_owner_history(spark, folder).where("IS_CURRENT").select("ORDER_ID", "CUSTOMER_ID")
    month = F.trunc("O_ORDERDATE", "month").alias("ORDER_MONTH")
    value = F.coalesce(F.col("O_TOTALPRICE"), F.lit(0)).alias("_value")
    # Summed per customer and month first, so a customer with very many orders reaches the join as few rows.
    per_customer = do.select("ORDER_ID", month, value).join(owner, "ORDER_ID").groupBy("CUSTOMER_ID", "ORDER_MONTH").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_value"))
    named = per_customer.join(dc, "CUSTOMER_ID")
    return named.groupBy("REGION_NAME", "NATION_NAME", "ORDER_MONTH").agg(
        F.sum("_n").cast("bigint").alias("ORDERS"), F.sum("_value").cast("decimal(22,2)").alias("REVENUE"))


def mart_lineage_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed file rows that delivered each customer and order version shown in the marts."""
    v = vault(spark, folder)
    flat = accepted_customers(flatten_customers(cust_landing(spark, folder)))
    feeds = [
        ("customer", add_customer_hashes(flat),
         current_satellite(v.sat_customer_details.select("CUSTOMER_HK", "CUSTOMER_HASHDIFF", LDTS), "CUSTOMER_HK", "CUSTOMER_HASHDIFF"),
         "CUSTOMER_HK", "CUSTOMER_HASHDIFF", v.hub_customer, "C_CUSTKEY"),
        ("orders", add_order_hashes(conform_orders(order_landing(spark, folder), keep_lineage=True)),
         current_business_order(v.bv_sat_order.select("ORDER_HK", "ORDER_HASHDIFF", LDTS)), "ORDER_HK", "ORDER_HASHDIFF", v.hub_order, "O_ORDERKEY"),
    ]
    parts = []
    for feed, staged, shown, hk, hd, hub, nk in feeds:
        # Dealt by version before repeats are dropped, as the join needs them so.
        landed = staged.select(hk, hd, LDTS, "FILENAME", "FILE_ROW_SEQ").repartition(hk, hd, LDTS).distinct()
        keys = hub.select(hk, F.col(nk).cast("decimal(38,0)").alias("BUSINESS_KEY"))
        parts.append(shown.select(hk, hd, LDTS).join(keys, hk).join(landed, [hk, hd, LDTS]).select(
            F.lit(feed).alias("FEED"), "BUSINESS_KEY", "FILENAME", "FILE_ROW_SEQ", LDTS))
    return _union(parts)


# Reference SQL (DuckDB dialect) for the direct-feed report, written straight over the source
# tables without the vault: every order counts once for its customer's nation and region.
DIRECT_FEED_REPORT_SQL = """
SELECT r.r_name AS REGION_NAME, n.n_name AS NATION_NAME,
       CASE WHEN o.o_orderpriority IN ('1-URGENT', '2-HIGH')
                 AND CAST(o.o_totalprice AS DECIMAL(12,2)) >= 200000 THEN 'Tier-1'
            WHEN o.o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM')
                 AND CAST(o.o_totalprice AS DECIMAL(12,2)) BETWEEN 150000 AND 200000 THEN 'Tier-2'
            ELSE 'Tier-3' END AS ORDER_PRIORITY_BUCKET,
       CAST(COUNT(*) AS BIGINT) AS CNT_ORDERS
FROM orders o
JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""


def landing_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landing rows per feed, reason and landing day, for ingest monitoring.

    Customer rows carry the flattening reason (bad_json, null_ldts, bad_value); order
    rows are rejected only for a missing load time.  LOAD_DAY is NULL for rows
    without a load time.
    """
    flat = flatten_customers(cust_landing(spark, folder)).where(F.col("REJECT_REASON").isNotNull())
    cust = flat.select(F.lit("customer").alias("FEED"), F.col("REJECT_REASON").alias("REASON"),
                       F.to_date(LDTS).alias("LOAD_DAY"))
    orders = order_landing(spark, folder).where(F.col("ldts").isNull()).select(
        F.lit("orders").alias("FEED"), F.lit("null_ldts").alias("REASON"), F.lit(None).cast("date").alias("LOAD_DAY"))
    return cust.unionByName(orders).groupBy("FEED", "REASON", "LOAD_DAY").agg(
        F.count(F.lit(1)).cast("bigint").alias("ROWS"))
