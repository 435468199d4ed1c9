"""Two builds of the marts compared value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.sets import union_all

#: The calendar is the same in every build.
COMPARED = ("dim_city", "dim_driver", "dim_rider", "fct_trips")


def changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every value that differs between rows with the same key, the first column:
    ``key``, ``column_name``, ``old_value`` and ``new_value`` as text. NULL equals NULL."""
    key, *columns = old.columns
    both = old.alias("o").join(new.alias("n"), key)
    changes = [
        F.when(
            ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"o.{c}").cast("string").alias("old_value"),
                F.col(f"n.{c}").cast("string").alias("new_value"),
            ),
        )
        for c in columns
    ]
    return both.select(F.col(key).alias("key"), F.explode(F.array_compact(F.array(*changes))).alias("c")).select("key", "c.*")


def mart_build_diff(old: dict[str, DataFrame], new: dict[str, DataFrame], target: str) -> DataFrame:
    """Compare the marts of two builds by key and write all changed values to
    ``target``, one folder per ``mart_name``.

    Both builds must have the same columns. Returns one row per mart and column
    other than the key: ``common_rows`` (keys in both builds), ``changed_rows``,
    ``added_rows`` (keys only in ``new``) and ``removed_rows``. Counting keys reads
    only the keys; wide rows meet once, to find the changes.
    """
    reports = []
    for name in COMPARED:
        key, *columns = old[name].columns
        path = f"{target}/mart_name={name}"
        changed_values(old[name], new[name]).write.parquet(path)
        changed = old[name].sparkSession.read.parquet(path).groupBy("column_name").agg(F.count(F.lit(1)).alias("changed_rows"))
        keys = old[name].select(key, F.lit(1).alias("o")).join(new[name].select(key, F.lit(1).alias("n")), key, "full")
        counts = keys.agg(
            F.count_if(F.col("o").isNotNull() & F.col("n").isNotNull()).alias("common_rows"),
            F.count_if(F.col("o").isNull()).alias("added_rows"),
            F.count_if(F.col("n").isNull()).alias("removed_rows"),
        )
        listed = counts.withColumn("column_name", F.explode(F.array(*map(F.lit, columns))))
        reports.append(listed.join(changed, "column_name", "left").select(
            F.lit(name).alias("mart_name"), "column_name", "common_rows",
            F.coalesce("changed_rows", F.lit(0)).alias("changed_rows"), "added_rows", "removed_rows",
        ))
    return union_all(reports)
