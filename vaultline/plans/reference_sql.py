"""Reference SQL (DuckDB dialect) for order-side jobs and the customer hub, written from their definitions.

Each constant states, over the landing tables registered as views under their own names, what
the job of the same purpose returns.  They are independent of the DataFrame code (windows
instead of aggregates, SQL hashing instead of Column expressions) and serve as its test
oracle.  Order text in the feeds is ASCII, where DuckDB and Spark upper-case alike.
"""

from __future__ import annotations


def _ht(x: str) -> str:
    """Hash text of a value: trimmed of U+0020, upper-cased, '' as NULL."""
    return f"NULLIF(UPPER(TRIM(CAST({x} AS VARCHAR), ' ')), '')"


def _joined(cols: list[str]) -> str:
    return "CONCAT_WS('^', " + ", ".join(f"COALESCE({_ht(c)}, '-1')" for c in cols) + ")"


# Payload columns sorted by lower-cased name, as hashdiffs take them.
_ORDER_HASHDIFF_COLUMNS = ["O_CLERK", "O_COMMENT", "O_ORDERDATE", "O_ORDERPRIORITY", "O_ORDERSTATUS", "O_SHIPPRIORITY", "O_TOTALPRICE"]
_ORDER_PAYLOAD = "O_ORDERSTATUS, O_TOTALPRICE, O_ORDERDATE, O_ORDERPRIORITY, O_CLERK, O_SHIPPRIORITY, O_COMMENT"
_PAYLOAD_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _ORDER_PAYLOAD.split(", "))
_SPLIT = "TIMESTAMP '2026-04-01 00:00:00'"

_TYPED = """typed AS (
  SELECT o_orderkey AS O_ORDERKEY, o_custkey AS O_CUSTKEY, o_orderstatus AS O_ORDERSTATUS,
         CAST(o_totalprice AS DECIMAL(12,2)) AS O_TOTALPRICE, o_orderdate AS O_ORDERDATE,
         o_orderpriority AS O_ORDERPRIORITY, o_clerk AS O_CLERK, o_shippriority AS O_SHIPPRIORITY,
         o_comment AS O_COMMENT, CAST(ldts AS TIMESTAMP) AS LOAD_DATETIME, rsrc AS RECORD_SOURCE
  FROM order_landing WHERE ldts IS NOT NULL)"""

_STAGED = f"""staged AS (
  SELECT *, unhex(sha1({_ht('O_ORDERKEY')})) AS ORDER_HK,
         unhex(sha1({_ht('O_CUSTKEY')})) AS CUSTOMER_HK,
         unhex(sha1(NULLIF({_joined(['O_ORDERKEY', 'O_CUSTKEY'])}, '-1^-1'))) AS CUSTOMER_ORDER_HK,
         unhex(sha1({_joined(_ORDER_HASHDIFF_COLUMNS)})) AS ORDER_HASHDIFF
  FROM typed)"""


def _sat(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT ORDER_HK, ORDER_HASHDIFF, {_ORDER_PAYLOAD}, LOAD_DATETIME, RECORD_SOURCE FROM (
    SELECT *, LAG(ORDER_HASHDIFF) OVER (PARTITION BY ORDER_HK ORDER BY LOAD_DATETIME, ORDER_HASHDIFF,
                                        RECORD_SOURCE NULLS FIRST, {_PAYLOAD_ORDER}) AS prev
    FROM {source} WHERE ORDER_HK IS NOT NULL)
  WHERE prev IS NULL OR prev <> ORDER_HASHDIFF)"""


_TIER = """CASE WHEN O_ORDERPRIORITY IN ('1-URGENT', '2-HIGH') AND O_TOTALPRICE >= 200000 THEN 'Tier-1'
            WHEN O_ORDERPRIORITY IN ('1-URGENT', '2-HIGH', '3-MEDIUM') AND O_TOTALPRICE BETWEEN 150000 AND 200000 THEN 'Tier-2'
            ELSE 'Tier-3' END"""

_BV = f"""bv AS (
  SELECT ORDER_HK, LOAD_DATETIME, {_ORDER_PAYLOAD}, ORDER_HASHDIFF, RECORD_SOURCE, {_TIER} AS ORDER_PRIORITY_BUCKET
  FROM sat)"""

_HUB = """hub AS (
  SELECT ORDER_HK, O_ORDERKEY, LOAD_DATETIME, RECORD_SOURCE FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ORDER_HK ORDER BY LOAD_DATETIME, RECORD_SOURCE) AS rn
    FROM staged WHERE ORDER_HK IS NOT NULL) WHERE rn = 1)"""

_LINK = """link AS (
  SELECT CUSTOMER_ORDER_HK, CUSTOMER_HK, ORDER_HK, LOAD_DATETIME, RECORD_SOURCE FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CUSTOMER_ORDER_HK ORDER BY LOAD_DATETIME, RECORD_SOURCE) AS rn
    FROM staged WHERE CUSTOMER_ORDER_HK IS NOT NULL AND ORDER_HK IS NOT NULL AND CUSTOMER_HK IS NOT NULL)
  WHERE rn = 1)"""

_BASE = f"WITH {_TYPED},\n{_STAGED},\n{_sat('staged', 'sat')},\n{_BV},\n{_HUB},\n{_LINK}\n"

ORDERS_LANDING_TYPED_SQL = f"WITH {_TYPED} SELECT * FROM typed"

STAGE_ORDERS_SQL = f"WITH {_TYPED},\n{_STAGED} SELECT * FROM staged"

ORDER_MD5_SQL = f"""WITH {_TYPED}
SELECT O_ORDERKEY, O_CUSTKEY, LOAD_DATETIME,
       unhex(md5({_ht('O_ORDERKEY')})) AS ORDER_HK, unhex(md5({_ht('O_CUSTKEY')})) AS CUSTOMER_HK,
       unhex(md5(NULLIF({_joined(['O_ORDERKEY', 'O_CUSTKEY'])}, '-1^-1'))) AS CUSTOMER_ORDER_HK,
       unhex(md5({_joined(_ORDER_HASHDIFF_COLUMNS)})) AS ORDER_HASHDIFF
FROM typed"""

CUSTOMER_KEY_DIGESTS_SQL = f"""SELECT o_custkey AS O_CUSTKEY, unhex(sha1({_ht('o_custkey')})) AS CUSTOMER_HK
FROM (SELECT DISTINCT o_custkey FROM order_landing)"""

LINK_KEY_DIGESTS_SQL = f"""SELECT O_ORDERKEY, O_CUSTKEY,
       unhex(sha1(NULLIF({_joined(['O_ORDERKEY', 'O_CUSTKEY'])}, '-1^-1'))) AS CUSTOMER_ORDER_HK
FROM (SELECT DISTINCT o_orderkey AS O_ORDERKEY, o_custkey AS O_CUSTKEY FROM order_landing)"""

ORDER_PAYLOAD_DIGESTS_SQL = f"""WITH {_TYPED}
SELECT {_ORDER_PAYLOAD}, {_joined(_ORDER_HASHDIFF_COLUMNS)} AS HASHDIFF_TEXT,
       unhex(sha1({_joined(_ORDER_HASHDIFF_COLUMNS)})) AS ORDER_HASHDIFF
FROM (SELECT DISTINCT {_ORDER_PAYLOAD} FROM typed)"""

PRIORITY_TIERS_SQL = f"""WITH {_TYPED}
SELECT O_ORDERPRIORITY, O_TOTALPRICE, {_TIER} AS ORDER_PRIORITY_BUCKET
FROM (SELECT DISTINCT O_ORDERPRIORITY, O_TOTALPRICE FROM typed)"""

FIRST_TEN_ORDER_KEYS_SQL = f"""WITH {_TYPED}
SELECT * FROM typed WHERE O_ORDERKEY IN (
  SELECT DISTINCT O_ORDERKEY FROM typed WHERE O_ORDERKEY IS NOT NULL ORDER BY O_ORDERKEY LIMIT 10)"""

SECOND_KEY_PAGE_SQL = f"""WITH {_TYPED}
SELECT O_ORDERKEY, CAST(KEY_RANK AS BIGINT) AS KEY_RANK FROM (
  SELECT O_ORDERKEY, ROW_NUMBER() OVER (ORDER BY O_ORDERKEY) AS KEY_RANK
  FROM (SELECT DISTINCT O_ORDERKEY FROM typed WHERE O_ORDERKEY IS NOT NULL))
WHERE KEY_RANK BETWEEN 101 AND 200"""

NEXT_KEY_PAGE_SQL = f"""WITH {_TYPED},
keys AS (SELECT DISTINCT O_ORDERKEY FROM typed WHERE O_ORDERKEY IS NOT NULL),
after AS (SELECT MAX(O_ORDERKEY) AS k FROM (SELECT O_ORDERKEY FROM keys ORDER BY O_ORDERKEY LIMIT 100))
SELECT O_ORDERKEY FROM keys WHERE O_ORDERKEY > (SELECT k FROM after) ORDER BY O_ORDERKEY LIMIT 100"""

ORDER_HUB_SQL = _BASE + "SELECT * FROM hub"

CUSTOMER_ORDER_LINK_SQL = _BASE + "SELECT * FROM link"

ORDER_SATELLITE_SQL = _BASE + "SELECT * FROM sat"

BUSINESS_ORDER_SATELLITE_SQL = _BASE + "SELECT * FROM bv"

ORDER_DIMENSION_SQL = _BASE + f"""
SELECT h.O_ORDERKEY AS ORDER_ID, {', '.join('c.' + c for c in _ORDER_PAYLOAD.split(', '))}, c.ORDER_PRIORITY_BUCKET,
       c.LOAD_DATETIME AS EFFECTIVE_DTS, c.RECORD_SOURCE
FROM hub h JOIN (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ORDER_HK ORDER BY LOAD_DATETIME DESC, ORDER_HASHDIFF DESC) AS rn FROM bv
) c ON c.ORDER_HK = h.ORDER_HK AND c.rn = 1"""

TIER_CHANGES_SQL = _BASE + """
SELECT ORDER_HK, LOAD_DATETIME, PREV_BUCKET, ORDER_PRIORITY_BUCKET FROM (
  SELECT ORDER_HK, LOAD_DATETIME, ORDER_PRIORITY_BUCKET,
         LAG(ORDER_PRIORITY_BUCKET) OVER (PARTITION BY ORDER_HK ORDER BY LOAD_DATETIME, ORDER_HASHDIFF) AS PREV_BUCKET
  FROM bv) WHERE PREV_BUCKET IS NOT NULL AND PREV_BUCKET <> ORDER_PRIORITY_BUCKET"""

REASSIGNED_ORDERS_SQL = _BASE + """
SELECT h.O_ORDERKEY AS ORDER_ID, CAST(COUNT(*) AS BIGINT) AS CUSTOMERS,
       MIN(l.LOAD_DATETIME) AS FIRST_LINKED, MAX(l.LOAD_DATETIME) AS LAST_LINKED
FROM link l JOIN hub h ON h.ORDER_HK = l.ORDER_HK
GROUP BY h.O_ORDERKEY HAVING COUNT(*) >= 2"""

TIER1_RULE_VIOLATIONS_SQL = _BASE + """
SELECT ORDER_HK, LOAD_DATETIME, O_ORDERPRIORITY, O_TOTALPRICE, ORDER_PRIORITY_BUCKET FROM bv
WHERE ORDER_PRIORITY_BUCKET = 'Tier-1' AND (O_ORDERPRIORITY NOT IN ('1-URGENT', '2-HIGH') OR O_TOTALPRICE < 200000)"""

HIGH_WATER_ROWS_SQL = f"""WITH {_TYPED},
{_STAGED},
early AS (SELECT * FROM staged WHERE LOAD_DATETIME <= {_SPLIT}),
{_sat('early', 'sat_early')},
{_sat('staged', 'sat')}
SELECT ORDER_HK, LOAD_DATETIME, ORDER_HASHDIFF FROM sat
WHERE LOAD_DATETIME > COALESCE((SELECT MAX(LOAD_DATETIME) FROM sat_early), TIMESTAMP '1900-01-01 00:00:00')"""

PER_KEY_BUSINESS_ROWS_SQL = f"""WITH {_TYPED},
{_STAGED},
early AS (SELECT * FROM staged WHERE LOAD_DATETIME <= {_SPLIT}),
{_sat('early', 'sat_early')},
{_sat('staged', 'sat')},
{_BV},
stored AS (SELECT ORDER_HK, MAX(LOAD_DATETIME) AS m FROM sat_early GROUP BY ORDER_HK)
SELECT bv.* FROM bv LEFT JOIN stored s ON s.ORDER_HK = bv.ORDER_HK
WHERE s.m IS NULL OR bv.LOAD_DATETIME > s.m"""

LANDING_FRESHNESS_SQL = """
SELECT SOURCE, MAX_LDTS, (epoch(TIMESTAMP '2026-07-01 12:00:00') - epoch(MAX_LDTS)) / 3600.0 AS AGE_HOURS,
       CASE WHEN MAX_LDTS IS NULL OR (epoch(TIMESTAMP '2026-07-01 12:00:00') - epoch(MAX_LDTS)) / 3600.0 > 24
            THEN 'warn' ELSE 'pass' END AS STATUS
FROM (SELECT 'cust_landing' AS SOURCE, CAST(MAX(ldts) AS TIMESTAMP) AS MAX_LDTS FROM cust_landing
      UNION ALL SELECT 'order_landing', CAST(MAX(ldts) AS TIMESTAMP) FROM order_landing)"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "orders_landing_typed": ORDERS_LANDING_TYPED_SQL,
    "stage_orders": STAGE_ORDERS_SQL,
    "hash_settings_md5": ORDER_MD5_SQL,
    "hash_key": CUSTOMER_KEY_DIGESTS_SQL,
    "composite_hash_key": LINK_KEY_DIGESTS_SQL,
    "hashdiff": ORDER_PAYLOAD_DIGESTS_SQL,
    "priority_tier": PRIORITY_TIERS_SQL,
    "first_n_by_key": FIRST_TEN_ORDER_KEYS_SQL,
    "key_slice": SECOND_KEY_PAGE_SQL,
    "keyset_extract": NEXT_KEY_PAGE_SQL,
    "hub_order": ORDER_HUB_SQL,
    "link_customer_order": CUSTOMER_ORDER_LINK_SQL,
    "sat_order": ORDER_SATELLITE_SQL,
    "business_sat_order": BUSINESS_ORDER_SATELLITE_SQL,
    "dim_order": ORDER_DIMENSION_SQL,
    "tier_changes": TIER_CHANGES_SQL,
    "reassigned_orders": REASSIGNED_ORDERS_SQL,
    "check_tier1_rule": TIER1_RULE_VIOLATIONS_SQL,
    "high_water_filter": HIGH_WATER_ROWS_SQL,
    "business_sat_order_per_key": PER_KEY_BUSINESS_ROWS_SQL,
    "source_freshness": LANDING_FRESHNESS_SQL,
}

# Customer landing rows that stage: JSON objects with a load time whose present fields type.
# Integer fields take an integral number or integer text (blank text is NULL); the balance
# takes numeric text or a number.
_CUSTOMER_FIELDS = """fields AS (
  SELECT ldts, rsrc, raw_json,
         json_extract_string(raw_json, '$.C_CUSTKEY') AS k,
         json_extract_string(raw_json, '$.C_NATIONKEY') AS n,
         json_extract_string(raw_json, '$.C_ACCTBAL') AS b
  FROM cust_landing
  WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' AND ldts IS NOT NULL)"""

_INTEGER_OK = "({x} IS NULL OR TRIM({x}) = '' OR regexp_full_match(TRIM({x}), '[+-]?[0-9]+(\\.0+)?'))"

CUSTOMER_HUB_SQL = f"""WITH {_CUSTOMER_FIELDS},
staged AS (
  SELECT CAST(CAST(NULLIF(TRIM(k), '') AS DECIMAL(38,1)) AS DECIMAL(38,0)) AS C_CUSTKEY,
         CAST(ldts AS TIMESTAMP) AS LOAD_DATETIME, rsrc AS RECORD_SOURCE
  FROM fields
  WHERE {_INTEGER_OK.format(x='k')} AND {_INTEGER_OK.format(x='n')}
    AND (b IS NULL OR TRY_CAST(TRIM(b) AS DECIMAL(12,2)) IS NOT NULL)),
keyed AS (SELECT *, unhex(sha1(CAST(C_CUSTKEY AS VARCHAR))) AS CUSTOMER_HK FROM staged WHERE C_CUSTKEY IS NOT NULL)
SELECT CUSTOMER_HK, C_CUSTKEY, LOAD_DATETIME, RECORD_SOURCE FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CUSTOMER_HK ORDER BY LOAD_DATETIME, RECORD_SOURCE) AS rn FROM keyed)
WHERE rn = 1"""

REFERENCE_SQL["hub_customer"] = CUSTOMER_HUB_SQL


def _supply_rows(table: str, source: str, key: str, payload: dict[str, str] | None = None, needs: str = "TRUE") -> str:
    """Distinct hashes of one supply table; ``payload`` maps sorted column names to SQL values."""
    diff = f"unhex(sha1({_joined(list(payload.values()))}))" if payload else "CAST(NULL AS BLOB)"
    return f"""SELECT DISTINCT '{table}' AS TABLE_NAME, unhex(sha1({key})) AS HK, {diff} AS HASHDIFF
FROM {source} WHERE {needs} AND {key} IS NOT NULL"""


def _amount(column: str) -> str:
    return f"CAST({column} AS DECIMAL(12,2))"


_LINE_KEY = f"NULLIF({_joined(['l_orderkey', 'l_linenumber', 'l_partkey', 'l_suppkey'])}, '-1^-1^-1^-1')"
_LINE_PAYLOAD = {"l_discount": _amount("l_discount"), "l_extendedprice": _amount("l_extendedprice"), "l_linestatus": "l_linestatus",
                 "l_quantity": _amount("l_quantity"), "l_returnflag": "l_returnflag", "l_shipdate": "CAST(l_shipdate AS DATE)", "l_tax": _amount("l_tax")}

# Every row of the vault of suppliers, parts and order lines.
SUPPLY_VAULT_SQL = "\nUNION ALL\n".join([
    _supply_rows("hub_supplier", "supplier", _ht("s_suppkey")),
    _supply_rows("sat_supplier", "supplier", _ht("s_suppkey"), {"s_acctbal": _amount("s_acctbal"), "s_name": "s_name", "s_nationkey": "s_nationkey"}),
    _supply_rows("hub_part", "part", _ht("p_partkey")),
    _supply_rows("sat_part", "part", _ht("p_partkey"), {"p_brand": "p_brand", "p_name": "p_name", "p_retailprice": _amount("p_retailprice"), "p_size": "p_size", "p_type": "p_type"}),
    _supply_rows("hub_order", "lineitem", _ht("l_orderkey")),
    _supply_rows("link_order_line", "lineitem", _LINE_KEY, needs="l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL"),
    _supply_rows("sat_order_line", "lineitem", _LINE_KEY, _LINE_PAYLOAD),
])
