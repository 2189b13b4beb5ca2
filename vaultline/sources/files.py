"""Ingest raw landed files (JSON lines or CSV) into landing-table rows with file lineage.

Each output row keeps the record as landed plus its load time, record source,
file path and row number within the file.  The load time is the caller's (one
per ingest run) or, when none is given, the file's modification time.  A large
file is read and numbered by many tasks: each numbers the lines of its block
from zero, and a block starts where the lines of the blocks before it end.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.sources import csv_drop


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Files below ``root`` whose names match ``pattern``: path, and filename relative to ``root``.

    Only the folders are read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)
    return files.select("path", _relative(F.col("path"), root).alias("filename"))


def _relative(path: Column, root: str) -> Column:
    """``path`` without its scheme and the folder ``root``, percent signs decoded."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring_index(decoded, unquote(urlparse(root).path).rstrip("/") + "/", -1)


def numbered_lines(spark: SparkSession, path: str | list[str], *, skip_blank: bool = False, root: str | None = None) -> DataFrame:
    """Text lines of every file under ``path`` with file path, file time and line number from 1.

    Only a line feed ends a line.  With ``skip_blank``, blank lines are dropped and not counted;
    with ``root``, file paths are relative to it.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if skip_blank:
        text = text.where(F.trim("value") != F.lit(""))
    lines = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    name = F.col("_file") if root is None else _relative(F.col("_file"), root)
    # One row per block.  A block's lines are read by one task, so their ids follow each other.
    starts = blocks.select("_file", "_block", name.alias("filename"), (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(starts, ["_file", "_block"]).select("line", "filename", "_mtime", (F.col("_id") + F.col("_shift")).cast("bigint").alias("line_no"))


def _load_time(load_ts: str | None) -> Column:
    return F.col("_mtime").cast("timestamp_ntz") if load_ts is None else F.lit(load_ts).cast("timestamp_ntz")


def ingest_json_lines(spark: SparkSession, path: str | list[str], source: str, load_ts: str | None = None, *,
                      skip_blank: bool = True, root: str | None = None) -> DataFrame:
    """One landing row per line of the JSON-lines files under ``path``:
    raw_json, ldts, rsrc, filename, file_row_seq.  Blank lines are left out unless ``skip_blank`` is off."""
    return numbered_lines(spark, path, skip_blank=skip_blank, root=root).select(
        F.col("line").alias("raw_json"),
        _load_time(load_ts).alias("ldts"),
        F.lit(source).alias("rsrc"),
        "filename",
        F.col("line_no").alias("file_row_seq"),
    )


def ingest_order_csv(spark: SparkSession, path: str | list[str], source: str, load_ts: str | None = None, *,
                     root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Landing rows and quarantined lines of the order CSV files under ``path``.

    Files carry a header line; lines are parsed and validated as in the drop folder.
    """
    lines = numbered_lines(spark, path, root=root).select("filename", "line_no", "line", _load_time(load_ts).alias("arrived_at"))
    parsed = csv_drop.parse_lines(lines)
    return csv_drop.landed_rows(parsed, source), csv_drop.quarantined_lines(parsed)
