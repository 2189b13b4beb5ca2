"""History of record fields outside the fixed schema, one row per field and change of value.

New fields need no change here or in the tables; the satellite of the known fields stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key, hash_text
from vaultline.model import LDTS, RSRC
from vaultline.operators import history
from vaultline.plans.staging import accepted_customers
from vaultline.sources.landing import flatten_customers


def unexpected_fields(cust_landing: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per staged customer record and top-level field whose exact name is not ``expected``.

    Text values stay as given, JSON null is NULL and anything else is compact JSON text.
    """
    # The record travels with its source through the flattening.
    flat = accepted_customers(flatten_customers(cust_landing.withColumn("rsrc", F.struct("rsrc", "raw_json"))))
    keyed = flat.select(hash_key("C_CUSTKEY").alias("CUSTOMER_HK"), LDTS, F.col(f"{RSRC}.rsrc").alias(RSRC),
                        F.from_json(f"{RSRC}.raw_json", "map<string,string>").alias("_fields")).where(F.col("CUSTOMER_HK").isNotNull())
    return keyed.select("CUSTOMER_HK", LDTS, RSRC, F.explode("_fields").alias("FIELD_NAME", "FIELD_VALUE")).where(~F.col("FIELD_NAME").isin(*expected))


def field_history(fields: DataFrame) -> DataFrame:
    """Each field's first value and every later change of it, per customer.

    Values are compared as satellites compare theirs: case and outer spaces don't count.  A record
    without the field says nothing about it.
    """
    # An absent value sorts and compares as empty text, which no other value has.
    rows = fields.select(F.struct("CUSTOMER_HK", "FIELD_NAME").alias("_field"), LDTS, F.coalesce(hash_text("FIELD_VALUE"), F.lit("")).alias("_text"), RSRC, "FIELD_VALUE")
    kept = history.changed_rows(rows, "_field", "_text", [LDTS, "_text", RSRC, "FIELD_VALUE"])
    return kept.select("_field.*", "FIELD_VALUE", LDTS, RSRC)
