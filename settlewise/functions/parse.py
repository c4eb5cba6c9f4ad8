"""Strict typing of landed text: real calendar dates and exact decimals.

Each parser returns NULL when the text is not valid, so a load can tell a
missing value (NULL text) from a bad one (non-NULL text, NULL result).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the loads. They end in \z, as $ would also match before a line end.
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"      # dd/mm/yyyy
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"            # yyyy-mm-dd
POUNDS = r"^-?[0-9]{1,10}(\.[0-9]{1,3})?\z"            # major units, up to 3 decimals
PENCE = r"^-?[0-9]{1,18}\z"                            # integer minor units


def day_first_date(c: Column) -> Column:
    """dd/mm/yyyy text as a date; NULL unless it names a real day of years 1-9999."""
    ok = c.rlike(DAY_FIRST_DATE) & (F.substring(c, 7, 4) != "0000")
    return F.when(ok, F.try_to_date(c, "dd/MM/yyyy"))


def iso_date(c: Column) -> Column:
    """yyyy-mm-dd text as a date; NULL unless it names a real day of years 1-9999."""
    ok = c.rlike(ISO_DATE) & (F.substring(c, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))


def pounds_2dp(c: Column) -> Column:
    """Pounds text rounded half away from zero to two decimals, as decimal(12,2).

    NULL when the text is not a decimal of up to 10 integer and 3 fractional
    digits, or when rounding carries it past decimal(12,2).
    """
    exact = c.try_cast("decimal(13,3)")
    return F.when(c.rlike(POUNDS), F.round(exact, 2).try_cast("decimal(12,2)"))


def pence(c: Column) -> Column:
    """Integer pence text as decimal(18,0); NULL unless 1 to 18 digits with an optional sign."""
    return F.when(c.rlike(PENCE), c.try_cast("decimal(18,0)"))


def pence_to_pounds(c: Column) -> Column:
    """Exact division of pence by 100, as decimal(18,2)."""
    return (c / F.lit(100)).cast("decimal(18,2)")
