"""Reproducible stratified sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.ranking import top_k_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, per_stratum: int, seed: int
) -> DataFrame:
    """``min(per_stratum, size)`` distinct rows of every stratum, uniformly at random.

    Each row gets a pseudo-random priority, a 64-bit hash of the seed and
    its id; keeping the ``per_stratum`` lowest priorities of a stratum is a
    uniform sample without replacement, and the same seed and rows give the
    same sample. The top-k runs before the shuffle too, so a huge stratum
    costs at most ``per_stratum`` rows per map task.
    """
    priority = F.xxhash64(F.lit(seed), F.col(row_id))
    ranked = top_k_per_group(
        df.withColumn("__priority", priority), list(strata),
        [F.col("__priority").asc(), F.col(row_id).asc()], per_stratum, "__rank",
    )
    return ranked.drop("__priority", "__rank")
