"""Deterministic hash keys and hashdiffs as Spark column expressions.

The hash text of a value is its string form with outer U+0020 spaces removed,
upper-cased (full Unicode mapping) and with empty text treated as NULL.  Keys
hash that text directly; composite keys and hashdiffs join the texts of several
columns with a delimiter, writing NULL as a placeholder.  Hashdiffs sort their
columns by lower-cased name so that column order in a feed does not matter.
Nothing is escaped: a real placeholder value collides with NULL, which keeps
stored keys stable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPORTED_ALGORITHMS = ("sha1", "md5")


@dataclass(frozen=True)
class HashSpec:
    """Project-wide hash settings: digest algorithm, delimiter and NULL placeholder."""

    algorithm: str = "sha1"
    delimiter: str = "^"
    null_placeholder: str = "-1"

    def __post_init__(self) -> None:
        if self.algorithm not in SUPPORTED_ALGORITHMS:
            raise ValueError(
                f"unsupported hash algorithm {self.algorithm!r}; "
                f"choose one of {', '.join(SUPPORTED_ALGORITHMS)}"
            )


DEFAULT_SPEC = HashSpec()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_text(c: str | Column) -> Column:
    """Normalised text of one value: cast to string, trimmed, upper-cased, '' as NULL."""
    return F.nullif(F.upper(F.trim(_col(c).cast("string"))), F.lit(""))


def digest(text: Column, spec: HashSpec = DEFAULT_SPEC) -> Column:
    """Binary digest of a text column (20 bytes for SHA-1, 16 for MD5); NULL stays NULL."""
    if spec.algorithm == "sha1":
        return F.unhex(F.sha1(text.cast("binary")))
    return F.unhex(F.md5(text.cast("binary")))


def hash_key(c: str | Column, spec: HashSpec = DEFAULT_SPEC) -> Column:
    """Hash key of a single business key column; NULL or blank gives NULL."""
    return digest(hash_text(c), spec)


def _joined_text(cols: Sequence[str | Column], spec: HashSpec) -> Column:
    parts = [F.coalesce(hash_text(c), F.lit(spec.null_placeholder)) for c in cols]
    return F.concat_ws(spec.delimiter, *parts)


def composite_text(cols: Sequence[str | Column], spec: HashSpec = DEFAULT_SPEC) -> Column:
    """Hashed text of a composite key in declared order; NULL when every part is NULL."""
    all_null = spec.delimiter.join([spec.null_placeholder] * len(cols))
    return F.nullif(_joined_text(cols, spec), F.lit(all_null))


def composite_hash_key(cols: Sequence[str | Column], spec: HashSpec = DEFAULT_SPEC) -> Column:
    """Hash key over several columns, in the order given. A one-column list is a plain key."""
    if len(cols) == 1:
        return hash_key(cols[0], spec)
    return digest(composite_text(cols, spec), spec)


def sorted_names(names: Sequence[str]) -> list[str]:
    """Column order used by hashdiffs: sorted on the lower-cased name."""
    return sorted(names, key=lambda n: (n.lower(), n))


def hashdiff_text(
    cols: Sequence[str] | Mapping[str, Column], spec: HashSpec = DEFAULT_SPEC
) -> Column:
    """Hashed text of a payload: columns sorted by lower-cased name, NULL as placeholder."""
    if isinstance(cols, Mapping):
        exprs = [cols[n] for n in sorted_names(list(cols))]
    else:
        exprs = [F.col(n) for n in sorted_names(list(cols))]
    return _joined_text(exprs, spec)


def hashdiff(cols: Sequence[str] | Mapping[str, Column], spec: HashSpec = DEFAULT_SPEC) -> Column:
    """Payload fingerprint; never NULL, since NULL parts take the placeholder."""
    return digest(hashdiff_text(cols, spec), spec)
