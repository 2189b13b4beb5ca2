"""Data-quality checks and reconciliation; each returns its violations or counts.

Checks are aggregates with partial (map-side) combining, so they scale with
the table without collecting anything to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# Rows of two or three narrow columns that one task groups in memory.
ROWS_PER_TASK = 2_000_000


def value_text(c: Column, dtype) -> Column:
    """Text of a checked value: lower-case hex for binary, plain text otherwise."""
    return F.lower(F.hex(c)) if isinstance(dtype, BinaryType) else c.cast("string")


def unique(df: DataFrame, column: str, table: str) -> DataFrame:
    """Non-NULL values of ``column`` on two or more rows: TABLE_NAME, COLUMN_NAME, VALUE, N."""
    dtype = df.schema[column].dataType
    dup = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("N")).where("N > 1")
    return dup.select(
        F.lit(table).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"),
        value_text(F.col(column), dtype).alias("VALUE"), F.col("N").cast("bigint").alias("N"),
    )


def not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """NULL count of each column, zeros included: TABLE_NAME, COLUMN_NAME, FAILURES.

    One pass over the table computes every column's count.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_{i}").cast("bigint").alias("FAILURES"))
        for i, c in enumerate(columns)
    ]))
    return counts.select(stack.alias("_s")).select(F.lit(table).alias("TABLE_NAME"), "_s.COLUMN_NAME", "_s.FAILURES")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-NULL ``column`` value absent from the parent."""
    p = parent.select(F.col(parent_column).alias("_pk"))
    c = child.where(F.col(column).isNotNull())
    return c.join(p, c[column] == p["_pk"], "left_anti")


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                  child_name: str, parent_name: str) -> DataFrame:
    """One row: CHILD, CHILD_COLUMN, PARENT, FAILURES (orphan rows), MISSING_KEYS (distinct values)."""
    # Counted per key before the join: a table with many rows a key then sends one for each.
    per_key = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    o = orphans(per_key, column, parent, parent_column)
    return o.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("FAILURES"),
        F.count(F.lit(1)).cast("bigint").alias("MISSING_KEYS"),
    ).select(
        F.lit(child_name).alias("CHILD"), F.lit(column).alias("CHILD_COLUMN"),
        F.lit(parent_name).alias("PARENT"), "FAILURES", "MISSING_KEYS",
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str], table: str) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match) with their counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("N")).select(
        F.lit(table).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"),
        F.col(column).cast("string").alias("VALUE"), F.col("N").cast("bigint").alias("N"),
    )


def unique_combination(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """One row: TABLE_NAME, COLUMNS, FAILURES (repeated combinations), ROWS_INVOLVED.

    NULLs compare equal, as grouping does.  Rows are dealt by the first column alone: its values then
    lie together and take little room in the shuffle.
    """
    # Counted, as rows that pack this well would else be merged into tasks too large for memory.
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    g = df.select(*columns).repartition(tasks, columns[0]).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return g.agg(
        F.count(F.lit(1)).cast("bigint").alias("FAILURES"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ROWS_INVOLVED"),
    ).select(F.lit(table).alias("TABLE_NAME"), F.lit(",".join(columns)).alias("COLUMNS"), "FAILURES", "ROWS_INVOLVED")


def rule_violations(df: DataFrame, applies: Column, violated: Column) -> DataFrame:
    """Rows where the rule applies and is broken; NULL verdicts are no violation."""
    return df.where(F.coalesce(applies, F.lit(False)) & F.coalesce(violated, F.lit(False)))


def repeated_pairs(sat: DataFrame, key: str, hashdiff: str, name: str) -> DataFrame:
    """(key, hashdiff) pairs stored on two or more rows: SATELLITE, HK, HASHDIFF, N."""
    g = sat.groupBy(key, hashdiff).agg(F.count(F.lit(1)).alias("N")).where("N > 1")
    return g.select(F.lit(name).alias("SATELLITE"), F.col(key).alias("HK"), F.col(hashdiff).alias("HASHDIFF"),
                    F.col("N").cast("bigint").alias("N"))


def reconcile(a: DataFrame, b: DataFrame, table: str, *, multiset: bool = False,
              exclude: Sequence[str] = ()) -> DataFrame:
    """Rows in one table and not the other, both ways: TABLE_NAME, MULTISET, ONLY_A, ONLY_B.

    Sets ignore repeats; with ``multiset`` repeats count.  ``exclude`` drops columns
    (such as load times) from the comparison.
    """
    return reconcile_both_ways(a, b, table, exclude=exclude).where(F.col("MULTISET") == F.lit(multiset))


def reconcile_both_ways(a: DataFrame, b: DataFrame, table: str, *, exclude: Sequence[str] = ()) -> DataFrame:
    """Two rows as ``reconcile`` gives them, comparing as sets and as multisets, from one shuffle.

    Equal rows of both tables meet in one group that counts them per side.  Rows meet by two 64-bit
    hashes over all columns, so that wide tables move 16 bytes a row.
    """
    cols = [c for c in a.columns if c not in exclude]
    sides = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    # A hash passes over NULLs, so it also takes which columns are NULL.
    row = [*cols, *(F.col(c).isNull() for c in cols)]
    hashes = [F.xxhash64(*row).alias("_h0"), F.xxhash64(F.lit("second"), *row).alias("_h1")]
    n = sides.select(*hashes, "_a", "_b").groupBy("_h0", "_h1").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    a_more, b_more = F.greatest(F.col("_a") - F.col("_b"), F.lit(0)), F.greatest(F.col("_b") - F.col("_a"), F.lit(0))
    counts = n.agg(
        F.array(
            F.struct(F.lit(False).alias("MULTISET"), F.count_if(F.col("_b") == 0).cast("bigint").alias("ONLY_A"),
                     F.count_if(F.col("_a") == 0).cast("bigint").alias("ONLY_B")),
            F.struct(F.lit(True).alias("MULTISET"), total(a_more).alias("ONLY_A"), total(b_more).alias("ONLY_B")),
        ).alias("_counts"))
    return counts.select(F.inline("_counts")).select(F.lit(table).alias("TABLE_NAME"), "MULTISET", "ONLY_A", "ONLY_B")


def freshness(df: DataFrame, column: str, now: str, warn_after_hours: float, source: str) -> DataFrame:
    """SOURCE, MAX_LDTS, AGE_HOURS, STATUS ('warn' when older than the limit or empty)."""
    nowc = F.lit(now).cast("timestamp_ntz")
    m = df.agg(F.max(column).alias("MAX_LDTS"))
    # An interval between zone-free times, so no clock change of the session's zone enters.
    gap = nowc - F.col("MAX_LDTS").cast("timestamp_ntz")
    day, hour, minute, second = (F.extract(F.lit(unit), gap).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    age = day * 24 + hour + minute / 60 + second / 3600
    return m.select(
        F.lit(source).alias("SOURCE"), F.col("MAX_LDTS"), age.cast("double").alias("AGE_HOURS"),
    ).withColumn(
        "STATUS",
        F.when(F.col("MAX_LDTS").isNull() | (F.col("AGE_HOURS") > F.lit(warn_after_hours)), F.lit("warn")).otherwise(F.lit("pass")),
    )
