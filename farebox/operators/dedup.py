"""Keeping the newest version of each key.

Change capture lands one row per captured version, plus exact repeats and
stale copies. ``latest_per_key`` keeps the whole newest row per key with a
``row_number() == 1`` filter over a window. Spark turns that shape into a
``WindowGroupLimit`` that runs before the shuffle as well as after it, so
each map task already reduces a key to one row: a key with millions of
versions costs no more shuffle than a key with one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__farebox_rank"


def drop_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key columns are all set (NULL keys never stage)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def _desc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str | Column],
    tie_break: Sequence[str | Column] = (),
) -> DataFrame:
    """Keep exactly one whole row per key: the greatest by ``order_by``.

    Every ordering column sorts descending with NULL last. Rows tied on all
    of them are interchangeable for the models (exact repeats); pass
    ``tie_break`` columns to make the choice deterministic.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [_desc(c) for c in list(order_by) + list(tie_break)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
