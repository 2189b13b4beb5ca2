"""Landing feeds: flatten JSON customer records and conform typed order rows.

Landing tables keep one row per landed record together with its load time
(``ldts``), record source (``rsrc``) and file lineage.  These functions turn them
into typed rows with ``LOAD_DATETIME`` and ``RECORD_SOURCE`` and mark rows that
cannot be staged.  They are pure projections: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import text
from vaultline.model import CUSTOMER_TYPES, LDTS, ORDER_TYPES, RSRC
from vaultline.session import spread

REJECT_BAD_JSON = "bad_json"
REJECT_NULL_LDTS = "null_ldts"
REJECT_BAD_VALUE = "bad_value"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``location``, spread over the cores."""
    return spread(spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet"))


def _is_integer_type(dtype: str) -> bool:
    return dtype.startswith("decimal") and dtype.endswith(",0)") or dtype in ("int", "bigint")


def _field_text(name: str, dtype: str) -> Column:
    """A top-level field of the parsed record ``_v`` as text.

    For integer fields a number such as 12.0 becomes 12; the text "12.0" stays as it is.
    """
    raw = F.variant_get(F.col("_v"), f"$.{name}", "string")
    if not _is_integer_type(dtype):
        return raw
    kind = F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{name}", "variant"))
    # The kind is asked for only where it matters, as it is dear.
    return F.when(raw.contains(".") & (kind != F.lit("STRING")), F.regexp_replace(raw, r"\.0+$", "")).otherwise(raw)


def flatten_json(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, str],
    keep: Mapping[str, str | Column],
) -> DataFrame:
    """Flatten JSON object records into typed columns by exact (case-sensitive) field name.

    Each field in ``fields`` maps to a Spark type.  Integer fields accept a JSON
    number or a string whose trimmed text is an integer (blank gives NULL);
    decimal fields accept a number or numeric string, rounded half away from
    zero; string fields are taken as given.  ``keep`` adds output columns from
    expressions over the input.  ``REJECT_REASON`` is 'bad_json' when the record is
    not a JSON object, 'null_ldts' when the ``LOAD_DATETIME`` kept is NULL and
    'bad_value' when a present field cannot be typed (that column is NULL).
    """
    parsed = df.select("*", F.try_parse_json(F.col(json_col)).alias("_v"))
    # Each field's text is taken once, in a projection of its own, as later steps use it several times.
    texts = {name: f"_text{i}" for i, name in enumerate(fields)}
    parsed = parsed.select("*", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT<"), F.lit(False)).alias("_object"),
                           *(_field_text(name, dtype).alias(texts[name]) for name, dtype in fields.items()))
    is_object = F.col("_object")
    out: dict[str, Column] = {}
    bad: list[Column] = []
    for name, dtype in fields.items():
        raw = F.col(texts[name])
        if dtype == "string":
            value = raw
        elif _is_integer_type(dtype):
            value = text.integer_value(raw, dtype)
            bad.append(text.integer_is_bad(raw, dtype))
        else:
            value = text.decimal_value(raw, dtype)
            bad.append(text.decimal_is_bad(raw, dtype))
        out[name] = F.when(is_object, value).cast(dtype)
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | F.coalesce(b, F.lit(False))
    kept = {k: (F.col(v) if isinstance(v, str) else v) for k, v in keep.items()}
    ldts = kept.get(LDTS)
    reason = F.when(~is_object, F.lit(REJECT_BAD_JSON))
    if ldts is not None:
        reason = reason.when(ldts.isNull(), F.lit(REJECT_NULL_LDTS))
    reason = reason.when(any_bad, F.lit(REJECT_BAD_VALUE))
    return parsed.select(
        *[c.alias(n) for n, c in out.items()],
        *[c.alias(n) for n, c in kept.items()],
        reason.alias("REJECT_REASON"),
    )


def flatten_customers(cust_landing: DataFrame) -> DataFrame:
    """Every customer landing row as typed columns with lineage and a reject reason."""
    return flatten_json(
        cust_landing,
        "raw_json",
        CUSTOMER_TYPES,
        {
            LDTS: F.col("ldts").cast("timestamp_ntz"),
            RSRC: F.col("rsrc"),
            "FILENAME": F.col("filename"),
            "FILE_ROW_SEQ": F.col("file_row_seq").cast("bigint"),
        },
    )


def conform_orders(order_landing: DataFrame, *, keep_lineage: bool = False) -> DataFrame:
    """Orders landing rows with the source's types, NULL load times left out.

    The landed price has scale 0; it is cast back to two decimals.  Text stays
    as given.  File lineage is dropped unless ``keep_lineage``.
    """
    cols = [F.col(n.lower()).cast(t).alias(n) for n, t in ORDER_TYPES.items()]
    cols += [F.col("ldts").cast("timestamp_ntz").alias(LDTS), F.col("rsrc").alias(RSRC)]
    if keep_lineage:
        cols += [F.col("filename").alias("FILENAME"), F.col("file_row_seq").cast("bigint").alias("FILE_ROW_SEQ")]
    return order_landing.where(F.col("ldts").isNotNull()).select(*cols)


def reference_table(df: DataFrame, columns: Mapping[str, str], load_ts: str, source: str) -> DataFrame:
    """A reference list stamped with a fixed load time and record source."""
    return df.select(
        *[F.col(src).alias(dst) for src, dst in columns.items()],
        F.lit(load_ts).cast("timestamp_ntz").alias(LDTS),
        F.lit(source).alias(RSRC),
    )


NATION_COLUMNS = {"n_nationkey": "N_NATIONKEY", "n_name": "N_NAME", "n_regionkey": "N_REGIONKEY", "n_comment": "N_COMMENT"}
REGION_COLUMNS = {"r_regionkey": "R_REGIONKEY", "r_name": "R_NAME", "r_comment": "R_COMMENT"}
