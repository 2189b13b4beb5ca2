"""Small helpers the corpus operators share: stored intermediates, split inputs and text cleaning."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import shared_root

# White space as the corpus operators understand it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def new_folder(df: DataFrame, label: str) -> str:
    """A path for one new table below the session's shared folder."""
    return f"{shared_root(df.sparkSession)}/corpus/{label}-{uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps start from files.

    A lost executor then costs a re-read instead of a recomputation, and a result used twice
    is computed once.
    """
    path = new_folder(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text with null as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def fold(id_column: str, parts: int) -> Column:
    """A stable fold number of a row: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def byte_planes(values: np.ndarray) -> bytes:
    """Integers byte by byte: all lowest bytes first.  Compression then removes the many zero bytes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_byte_planes(data: bytes, kind: type) -> np.ndarray:
    """The integers that ``byte_planes`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)
