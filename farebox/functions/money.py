"""Exact money arithmetic.

Money, surge and ratings are ``decimal(38,9)``. Spark gives
``decimal(38,9) - decimal(38,9)`` the type ``decimal(38,8)`` and drops a
digit, so both operands are narrowed to ``decimal(37,9)`` first, which makes
the difference an exact ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,9)"
_NARROW = "decimal(37,9)"


def exact(c: Column | str) -> Column:
    """Cast to the money type."""
    return (F.col(c) if isinstance(c, str) else c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Sum kept at ``decimal(38,9)``; an empty or all-NULL group gives NULL."""
    return F.sum(exact(c)).cast(EXACT)


def exact_diff(a: Column, b: Column) -> Column:
    """``a - b`` without losing the ninth decimal."""
    return (a.cast(_NARROW) - b.cast(_NARROW)).cast(EXACT)


def net_revenue(amount: Column | str, fee: Column | str) -> Column:
    """Amount minus fee, each NULL read as 0. May be negative."""
    a = F.coalesce(exact(amount), F.lit(0).cast(EXACT))
    f = F.coalesce(exact(fee), F.lit(0).cast(EXACT))
    return exact_diff(a, f)
