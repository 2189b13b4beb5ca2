"""Typed parsing of text fields with explicit failure detection, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain date as written in feeds.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A comma that sits outside double quotes (an even number of quotes follows it).
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def integer_value(text: Column, dtype: str = "decimal(38,0)") -> Column:
    """Trimmed integer text as ``dtype``; NULL when blank or not an integer."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def integer_is_bad(text: Column, dtype: str = "decimal(38,0)") -> Column:
    """True when non-blank text cannot be typed as an integer of ``dtype``."""
    t = F.trim(text)
    return text.isNotNull() & (t != F.lit("")) & integer_value(text, dtype).isNull()


def decimal_value(text: Column, dtype: str) -> Column:
    """Numeric text as a decimal, rounded half away from zero; NULL if not numeric."""
    return F.trim(text).try_cast(dtype)


def decimal_is_bad(text: Column, dtype: str) -> Column:
    """True when present text does not type as the decimal (blank included)."""
    return text.isNotNull() & decimal_value(text, dtype).isNull()


def csv_fields(line: Column) -> Column:
    """Split one CSV line on commas outside double quotes; fields keep their quotes."""
    return F.split(line, CSV_SEPARATOR, -1)


def csv_unquote(field: Column) -> Column:
    """Strip surrounding double quotes and undouble inner quotes; empty gives NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != F.lit(""), value)


def strict_date(text: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
