"""Stage the customer and order feeds: typed rows plus hash keys and hashdiffs.

Staging is one projection per feed (no joins, no shuffle).  The order stage
derives the customer key by hashing the order's customer number, so orders
never wait for customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import DEFAULT_SPEC, HashSpec, composite_hash_key, hash_key, hashdiff
from vaultline.model import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SOURCE,
    CUSTOMER_TYPES,
    LDTS,
    ORDER_COLUMNS,
    ORDER_TYPES,
    ORDERS_SOURCE,
    RSRC,
    HubSpec,
    SatSpec,
)
from vaultline.plans.mapping import CUSTOMER_FEED, ORDER_FEED, Source, add_hashes
from vaultline.sources.landing import conform_orders, flatten_customers

STAGE_CUSTOMER_COLUMNS = [*CUSTOMER_COLUMNS, LDTS, RSRC, "CUSTOMER_HK", "CUSTOMER_HASHDIFF"]
STAGE_ORDER_COLUMNS = [*ORDER_COLUMNS, LDTS, RSRC, "ORDER_HK", "CUSTOMER_HK", "CUSTOMER_ORDER_HK", "ORDER_HASHDIFF"]


def with_audit(df: DataFrame, load_ts: str | Column, source: str | Column) -> DataFrame:
    """Add LOAD_DATETIME and RECORD_SOURCE from constants or from columns of ``df``.

    A string load time is taken as a timestamp literal; pass ``F.col(...)`` to take it
    from a landing column.  The clock is never read here: callers pass the run's time.
    """
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp_ntz")
    src = source if isinstance(source, Column) else F.lit(source)
    return df.withColumns({LDTS: ts.cast("timestamp_ntz"), RSRC: src})


def add_customer_hashes(df: DataFrame, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """Customer hash key of C_CUSTKEY and the hashdiff of the seven payload columns."""
    return add_hashes(df, CUSTOMER_FEED, spec)


def add_order_hashes(df: DataFrame, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """Order, customer and link keys (order key first) and the order payload hashdiff."""
    return add_hashes(df, ORDER_FEED, spec)


def staged_by_key(typed: DataFrame, source: Source, sat: SatSpec, order: Sequence[str], *, small: bool, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed rows that have the satellite's business key, hashed, dealt by its hash key and sorted by that and ``order``.

    Hub, link and satellite then find each key's rows together and in order.  Digests do not compress, so only
    the hash key moves with the rows and the others are computed where the rows arrive.  A ``small``
    delivery is dealt over the cores, others over the session's shuffle partitions.
    """
    keyed = typed.dropna(how="all", subset=list(source.keys[sat.pk])).withColumn(sat.pk, composite_hash_key(list(source.keys[sat.pk]), spec))
    dealt = keyed.repartition(typed.sparkSession.sparkContext.defaultParallelism, sat.pk) if small else keyed.repartition(sat.pk)
    return add_hashes(dealt, source, spec, present=sat.pk).sortWithinPartitions(sat.pk, *order)


def accepted_customers(flat: DataFrame) -> DataFrame:
    """Flattened customer rows that stage (no reject reason).

    Written as an expansion of none or one row: a plain filter would be moved below the
    flattening and parse every record again for each field it looks at.
    """
    row = F.array(F.struct(*flat.columns))
    return flat.select(F.inline(F.when(F.col("REJECT_REASON").isNull(), row)))


def stage_customer(cust_landing: DataFrame, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """Valid customer landing records with CUSTOMER_HK and CUSTOMER_HASHDIFF."""
    flat = accepted_customers(flatten_customers(cust_landing))
    return add_customer_hashes(flat, spec).select(*STAGE_CUSTOMER_COLUMNS)


def stage_orders(order_landing: DataFrame, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed order landing rows with order, customer and link keys and the hashdiff."""
    return add_order_hashes(conform_orders(order_landing), spec).select(*STAGE_ORDER_COLUMNS)


def stage_direct(customer: DataFrame, orders: DataFrame, load_ts: str,
                 spec: HashSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Stage typed source tables (the direct feed) at one load time.

    Only the payload columns the sources carry enter the hashdiffs; columns the
    sources lack are NULL in the stage so that downstream tables keep their shape.
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    c_payload = {
        "C_NAME": F.col("c_name").cast("string"),
        "C_NATIONKEY": F.col("c_nationkey").cast("decimal(38,0)"),
        "C_ACCTBAL": F.col("c_acctbal").cast("decimal(12,2)"),
        "C_MKTSEGMENT": F.col("c_mktsegment").cast("string"),
    }
    c = customer.select(F.col("c_custkey").cast("decimal(38,0)").alias("C_CUSTKEY"),
                        *[v.alias(k) for k, v in c_payload.items()])
    c = c.withColumns({LDTS: ts, RSRC: F.lit(CUSTOMER_SOURCE),
                       "CUSTOMER_HK": hash_key("C_CUSTKEY", spec),
                       "CUSTOMER_HASHDIFF": hashdiff({k: F.col(k) for k in c_payload}, spec)})
    c = c.select(*[F.col(n) if n in c.columns else F.lit(None).cast(t).alias(n) for n, t in _stage_types(STAGE_CUSTOMER_COLUMNS, CUSTOMER_TYPES)])
    o_payload = {
        "O_ORDERSTATUS": F.col("o_orderstatus").cast("string"),
        "O_TOTALPRICE": F.col("o_totalprice").cast("decimal(12,2)"),
        "O_ORDERDATE": F.col("o_orderdate").cast("date"),
        "O_ORDERPRIORITY": F.col("o_orderpriority").cast("string"),
    }
    o = orders.select(F.col("o_orderkey").cast("bigint").alias("O_ORDERKEY"),
                      F.col("o_custkey").cast("bigint").alias("O_CUSTKEY"),
                      *[v.alias(k) for k, v in o_payload.items()])
    o = o.withColumns({LDTS: ts, RSRC: F.lit(ORDERS_SOURCE),
                       "ORDER_HK": hash_key("O_ORDERKEY", spec),
                       "CUSTOMER_HK": hash_key("O_CUSTKEY", spec),
                       "CUSTOMER_ORDER_HK": composite_hash_key(["O_ORDERKEY", "O_CUSTKEY"], spec),
                       "ORDER_HASHDIFF": hashdiff({k: F.col(k) for k in o_payload}, spec)})
    o = o.select(*[F.col(n) if n in o.columns else F.lit(None).cast(t).alias(n) for n, t in _stage_types(STAGE_ORDER_COLUMNS, ORDER_TYPES)])
    return c, o


def _stage_types(columns: list[str], types: dict[str, str]) -> list[tuple[str, str]]:
    extra = {LDTS: "timestamp_ntz", RSRC: "string"}
    return [(n, types.get(n, extra.get(n, "binary"))) for n in columns]


# An event stream used as a change feed: key user_id, load time ts, payload event_type.
EVENTS_SOURCE = "EVENTS"
EVENTS_HUB = HubSpec("hub_user", "USER_HK", "USER_ID")
EVENTS_SAT = SatSpec("sat_user_events", "USER_HK", "USER_HASHDIFF", ("EVENT_TYPE",))


def stage_events(events: DataFrame, spec: HashSpec = DEFAULT_SPEC) -> DataFrame:
    """Events with a user key and load time, hashed as a one-column-payload change feed."""
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("user_id").alias("USER_ID"), F.col("event_type").alias("EVENT_TYPE"),
        F.col("ts").cast("timestamp_ntz").alias(LDTS), F.lit(EVENTS_SOURCE).alias(RSRC))
    return e.withColumns({"USER_HK": hash_key("USER_ID", spec), "USER_HASHDIFF": hashdiff(["EVENT_TYPE"], spec)})
