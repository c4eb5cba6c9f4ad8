"""Column expressions for landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts the CSV loads read as "no value": empty, NULL and null.
NULL_TOKENS = ("", "NULL", "null")


def null_tokens(c: Column) -> Column:
    """NULL for the exact null texts, the field unchanged otherwise."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def differs_from_upper(c: Column) -> Column:
    """True when the text changes under upper-casing; NULL for NULL."""
    return c != F.upper(c)


def differs_from_trim(c: Column) -> Column:
    """True when the text carries leading or trailing spaces; NULL for NULL."""
    return c != trim_spaces(c)
