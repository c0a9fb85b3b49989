"""Exact integer arithmetic for counts and percentages.

Shares are printed from integer tenths of a percent, rounded half up, so that
1/16 prints as ``6.3%``.  Binary floating point and ``bround`` (half to even)
would print ``6.2%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def checked_int(value: Column, what: str = "value") -> Column:
    """Narrow to ``int``, raising an error on overflow whatever the ANSI setting."""
    return F.when(value.isNull(), F.lit(None).cast("int")).when(
        value.between(INT_MIN, INT_MAX), value.cast("int")
    ).otherwise(F.raise_error(F.lit(f"{what} does not fit in a 32-bit integer")).cast("int"))


def int_div(a: Column, b: Column | int) -> Column:
    """Integer quotient ``a div b`` for ``a >= 0`` and ``b > 0``, exactly.

    ``a - a % b`` is a multiple of ``b``, so the decimal division has no
    remainder to round.
    """
    a = a.cast("decimal(38,0)")
    b = (b if isinstance(b, Column) else F.lit(b)).cast("decimal(38,0)")
    return ((a - a % b) / b).cast("bigint")


def percent_tenths(part: Column, total: Column) -> Column:
    """``1000 * part / total`` rounded half up to an integer, computed exactly.

    For ``part >= 0`` and ``total > 0`` this is ``(2000 * part + total) div
    (2 * total)``, done in ``decimal(38,0)`` so no 64-bit count overflows.
    """
    p = part.cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    return int_div(p * 2000 + t, t * 2)


def percent_text(tenths: Column) -> Column:
    """``tenths div 10``, ``.``, ``tenths mod 10``, ``%``: ``63`` prints ``6.3%``."""
    return F.concat(
        int_div(tenths, 10).cast("string"),
        F.lit("."),
        (tenths % 10).cast("string"),
        F.lit("%"),
    )
