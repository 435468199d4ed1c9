"""Changes of the winning version of each key from one micro-batch to the next.

A version wins if it is greatest by the ordering columns (descending, NULL
last). Rows of a batch count in order of their extraction time: whenever one
beats all versions before it, the old winner is retracted (sign -1) and the new
one added (sign +1), both stamped with that extraction time. A row that loses
never replaces the winner, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGN = "change_sign"
CHANGE_TIME = "change_time"


def version_changes(rows: DataFrame, earlier: DataFrame, key: str, order: Sequence[str], time_col: str) -> DataFrame:
    """Signed changes that ``rows`` make to the winners among ``earlier`` versions (NULL keys dropped).

    Returns ``change_sign`` (+1 or -1), ``change_time``, the key and the columns in ``order``.
    """
    greatest = F.max(F.struct(*order))
    at = F.col(time_col).cast("timestamp").alias(CHANGE_TIME)
    new = rows.where(F.col(key).isNotNull()).groupBy(key, at).agg(greatest.alias("best"))
    known = earlier.groupBy(key).agg(greatest.alias("known"))
    before = Window.partitionBy(key).orderBy(F.col(CHANGE_TIME).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    won = (
        new.join(known, key, "left")
        .withColumn("beaten", F.greatest("known", F.max("best").over(before)))
        .where(F.col("beaten").isNull() | (F.col("best") > F.col("beaten")))
    )
    both = F.array(F.struct(F.lit(-1).alias(SIGN), F.col("beaten").alias("row")), F.struct(F.lit(1).alias(SIGN), F.col("best").alias("row")))
    signed = won.select(key, CHANGE_TIME, F.explode(both).alias("change")).where("change.row is not null")
    return signed.select(f"change.{SIGN}", CHANGE_TIME, key, "change.row.*")
