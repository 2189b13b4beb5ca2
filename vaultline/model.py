"""The customer/order configuration of the vault: columns, tables and their keys.

Only this module knows about customers and orders; the operators are generic
and take these specs as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LDTS = "LOAD_DATETIME"
RSRC = "RECORD_SOURCE"


@dataclass(frozen=True)
class HubSpec:
    """A hub: one row per business key, first sighting."""

    name: str
    pk: str
    nk: str


@dataclass(frozen=True)
class LinkSpec:
    """A link: one row per combination of parent keys, first sighting.

    ``whole_numbers`` says that all business keys are whole numbers.  Their text holds no delimiter, so
    that each link key stands for one combination.  ``dealt_by`` is the parent key by which a load deals
    the rows that fill the link.
    """

    name: str
    pk: str
    fks: tuple[str, ...]
    whole_numbers: bool = False
    dealt_by: str | None = None


@dataclass(frozen=True)
class SatSpec:
    """A satellite: one row per key and payload change, insert-only."""

    name: str
    pk: str
    hashdiff: str
    payload: tuple[str, ...]
    extra_order: tuple[str, ...] = field(default=(RSRC,))

    @property
    def columns(self) -> list[str]:
        return [self.pk, self.hashdiff, *self.payload, LDTS, RSRC]


# Customer feed: typed columns of a flattened customer record.
CUSTOMER_TYPES = {
    "C_CUSTKEY": "decimal(38,0)",
    "C_NAME": "string",
    "C_ADDRESS": "string",
    "C_NATIONKEY": "decimal(38,0)",
    "C_PHONE": "string",
    "C_ACCTBAL": "decimal(12,2)",
    "C_MKTSEGMENT": "string",
    "C_COMMENT": "string",
}
CUSTOMER_COLUMNS = list(CUSTOMER_TYPES)
CUSTOMER_PAYLOAD = ("C_NAME", "C_ADDRESS", "C_NATIONKEY", "C_PHONE", "C_ACCTBAL", "C_MKTSEGMENT", "C_COMMENT")

# Orders feed: typed source columns.
ORDER_TYPES = {
    "O_ORDERKEY": "bigint",
    "O_CUSTKEY": "bigint",
    "O_ORDERSTATUS": "string",
    "O_TOTALPRICE": "decimal(12,2)",
    "O_ORDERDATE": "date",
    "O_ORDERPRIORITY": "string",
    "O_CLERK": "string",
    "O_SHIPPRIORITY": "int",
    "O_COMMENT": "string",
}
ORDER_COLUMNS = list(ORDER_TYPES)
ORDER_PAYLOAD = ("O_ORDERSTATUS", "O_TOTALPRICE", "O_ORDERDATE", "O_ORDERPRIORITY", "O_CLERK", "O_SHIPPRIORITY", "O_COMMENT")

HUB_CUSTOMER = HubSpec("hub_customer", "CUSTOMER_HK", "C_CUSTKEY")
HUB_ORDER = HubSpec("hub_order", "ORDER_HK", "O_ORDERKEY")
LINK_CUSTOMER_ORDER = LinkSpec("link_customer_order", "CUSTOMER_ORDER_HK", ("CUSTOMER_HK", "ORDER_HK"), whole_numbers=True, dealt_by="ORDER_HK")
SAT_CUSTOMER = SatSpec("sat_customer_details", "CUSTOMER_HK", "CUSTOMER_HASHDIFF", CUSTOMER_PAYLOAD)
SAT_ORDER = SatSpec("sat_order_details", "ORDER_HK", "ORDER_HASHDIFF", ORDER_PAYLOAD)
BV_SAT_ORDER = "bv_sat_order"

VAULT_TABLES = (
    "hub_customer",
    "hub_order",
    "link_customer_order",
    "sat_customer_details",
    "sat_order_details",
    "bv_sat_order",
)

CUSTOMER_SOURCE = "CUSTOMER_SYSTEM"
ORDERS_SOURCE = "ORDERS_SYSTEM"
REFERENCE_SOURCE = "STATIC_REFERENCE"

# Business satellite of orders: satellite columns reordered, plus the tier.
BV_SAT_ORDER_COLUMNS = ["ORDER_HK", LDTS, *ORDER_PAYLOAD, "ORDER_HASHDIFF", RSRC, "ORDER_PRIORITY_BUCKET"]
