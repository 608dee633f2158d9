"""Defensive parsing of landing-file strings into typed columns.

All helpers return Column expressions built from Spark built-ins, so they run
inside whole-stage code generation and never raise on dirty input: a value
that does not parse becomes NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity in every effective-dated table.
OPEN_END = dt.date(2200, 1, 1)
# Open end as written on surety bonds.
BOND_OPEN_END = dt.date(2099, 12, 31)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or only blanks."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def ymd_date(c: str | Column) -> Column:
    """A ``yyyyMMdd`` string that is a real calendar date, else NULL."""
    c = col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_ymd_date(c: str | Column) -> Column:
    return ymd_date(c).isNotNull()


def single_run_date(c: str | Column) -> Column:
    """Date read from the only run of digits in the field, else NULL.

    ``' 20240105'`` parses; ``'2024-01-05'``, ``'05/01/2024'`` and two dates
    in one field do not.
    """
    c = col(c)
    run = F.regexp_extract(c, "[0-9]+", 0)
    return F.when(F.regexp_count(c, F.lit("[0-9]+")) == 1, ymd_date(run))


def comma_decimal(c: str | Column, precision: int = 18, scale: int = 3) -> Column:
    """Decimal read from the only run of digits and commas, comma as point.

    A minus directly before the run is kept.  ``'1,5'`` is 1.5, ``'-1,5'`` is
    -1.5 and ``'1.5'`` (two runs) is NULL.
    """
    c = col(c)
    run = F.regexp_extract(c, "-?[0-9,]+", 0)
    text = F.translate(run, ",", ".")
    return F.when(F.regexp_count(c, F.lit("[0-9,]+")) == 1,
                  text.try_cast(f"decimal({precision},{scale})"))


def digits_int(c: str | Column, type_name: str = "int") -> Column:
    """Integer when the field is only digits, else NULL."""
    c = col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast(type_name))


def digits_decimal(c: str | Column, precision: int = 30) -> Column:
    """Whole number of up to ``precision`` digits when the field is only digits."""
    c = col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast(f"decimal({precision},0)"))


def number_or_zero(c: str | Column) -> Column:
    """A string of digits as a long, 0 otherwise."""
    c = col(c)
    return F.coalesce(digits_int(c, "bigint"), F.lit(0).cast("bigint"))


def pad(c: str | Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; a longer value stays whole, so different values stay different."""
    return F.when(F.length(col(c)) >= width, col(c)).otherwise(F.lpad(col(c), width, fill))


def yyyymm(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyyMM")


def yyyymmdd(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyyMMdd")


def month_start(yyyymm_text: str | Column) -> Column:
    """First day of a ``yyyyMM`` month, NULL when the text is not a month."""
    c = col(yyyymm_text)
    return F.when(c.rlike("^[0-9]{6}$"),
                  F.try_to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))
