"""Data checks: not-NULL, unique, accepted values, relationships, freshness.

Each check has two forms: one returning the violating rows (for a look at
what is wrong) and one that counts failures in a single-row DataFrame, so a
whole suite becomes one union of small aggregates. Checks of the same table
that need no shuffle (not-NULL, accepted values) share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import utc_instant
from farebox.operators.sets import union_all


# Violations -------------------------------------------------------------------

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value seen more than once, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its row count.
    The comparison is exact (case-sensitive)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` value in ``parent``.

    A left anti join: the parent side is reduced to its distinct keys first,
    so a parent with repeated keys cannot multiply work.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


# Check specs and failure counts -----------------------------------------------

@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships
    values: tuple = ()
    parent: str | None = None
    field: str | None = None


def _q(name: str) -> str:
    """Quote an identifier for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _lit(value) -> str:
    """A SQL literal for a string or a number."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def _stack(checks: list[Check], cols: list[str]) -> str:
    """One row per check out of a one-row frame of failure counts."""
    rows = ", ".join(
        f"{_lit(c.table)}, {_lit(c.column)}, {_lit(c.kind)}, CAST({col} AS BIGINT)"
        for c, col in zip(checks, cols)
    )
    return f"stack({len(checks)}, {rows}) AS (table_name, column_name, check_name, failures)"


# The suite builds its aggregates from SQL expression text: one call per
# expression list instead of several driver-to-JVM calls per column
# function, which dominates planning time for dozens of checks.


def _single_table_counts(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """not_null and accepted_values checks of one table in one aggregate."""
    exprs = []
    for i, c in enumerate(checks):
        col = _q(c.column)
        if c.kind == "not_null":
            exprs.append(f"count_if({col} IS NULL) AS c{i}")
        else:
            allowed = ", ".join(_lit(v) for v in c.values)
            exprs.append(f"count(DISTINCT CASE WHEN NOT ({col} IN ({allowed})) THEN {col} END) AS c{i}")
    return df.selectExpr(*exprs).selectExpr(_stack(checks, [f"c{i}" for i in range(len(checks))]))


def key_spaces(checks: Sequence[Check]) -> list[list[Check]]:
    """The checks in groups that compare no column with one of another group."""
    spaces: list[tuple[set, list[Check]]] = []
    for c in checks:
        columns, own = {(c.table, c.column)} | ({(c.parent, c.field)} if c.parent else set()), [c]
        apart = []
        for others, found in spaces:
            if columns & others:
                columns, own = columns | others, found + own
            else:
                apart.append((others, found))
        spaces = [*apart, (columns, own)]
    return [own for _, own in spaces]


def _key_counts(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """unique and relationships checks of one key space together, in one shuffle of keys.

    Every distinct (table, column) that a check reads is scanned once and
    its non-NULL values are tagged with a source number. One group-by on the
    key value then counts, per key, the rows of every source. A unique
    failure is a key whose source count is two or more; a relationships
    failure is every child row whose key has a zero count in the parent
    source. Every key holds a count for each source while it is grouped, so
    columns that are never compared are counted apart. Partial aggregation
    before the shuffle collapses hot keys to one row per map task.
    """
    integral = {"LongType", "IntegerType", "ShortType", "ByteType"}
    sources: dict[tuple[str, str], int] = {}
    for c in checks:
        sources.setdefault((c.table, c.column), len(sources))
        if c.parent:
            sources.setdefault((c.parent, c.field), len(sources))
    types = {type(tables[t].schema[col].dataType).__name__ for t, col in sources}
    key_type = "BIGINT" if types <= integral else "STRING"
    parts = [
        tables[t].selectExpr(f"{i} AS src", f"CAST({_q(col)} AS {key_type}) AS key").where("key IS NOT NULL")
        for (t, col), i in sources.items()
    ]
    per_key = union_all(parts).groupBy("key").agg(
        *[F.expr(f"count_if(src = {i}) AS s{i}") for i in sources.values()]
    )
    results = []
    for j, c in enumerate(checks):
        own = f"s{sources[(c.table, c.column)]}"
        if c.kind == "unique":
            results.append(f"count_if({own} > 1) AS c{j}")
        else:
            parent = f"s{sources[(c.parent, c.field)]}"
            results.append(f"coalesce(sum(CASE WHEN {parent} = 0 THEN {own} END), 0) AS c{j}")
    return per_key.selectExpr(*results).selectExpr(_stack(checks, [f"c{j}" for j in range(len(checks))]))


def failure_counts(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, column_name, check_name, failures, status.

    Failures are NULL rows (not_null), distinct non-NULL values seen twice or
    more (unique), distinct non-NULL values outside the list
    (accepted_values) and child rows whose non-NULL value has no parent
    (relationships).
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    keyed: list[Check] = []
    for c in checks:
        if c.kind in ("not_null", "accepted_values"):
            by_table.setdefault(c.table, []).append(c)
        else:
            keyed.append(c)
    for table, cs in by_table.items():
        parts.append(_single_table_counts(tables[table], table, cs))
    parts.extend(_key_counts(tables, cs) for cs in key_spaces(keyed))
    return union_all(parts).selectExpr(
        "table_name", "column_name", "check_name", "failures",
        "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status",
    )


# Freshness --------------------------------------------------------------------

def freshness(
    sources: dict[str, DataFrame],
    loaded_at: str,
    as_of,
    warn_after_seconds: float = 3600,
    error_after_seconds: float = 7200,
) -> DataFrame:
    """Age of each source's newest load time against warn and error limits.

    An age exactly on a limit does not cross it; an empty source is an
    error. One aggregate per source, all in a single union.
    """
    as_of_col = utc_instant(as_of)
    parts = []
    for name, df in sources.items():
        parts.append(
            df.agg(F.max(F.col(loaded_at).cast("timestamp")).alias("max_loaded_at")).select(
                F.lit(name).alias("table_name"), "max_loaded_at"
            )
        )
    out = union_all(parts)
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000.0)
    return out.select(
        "table_name",
        "max_loaded_at",
        age.alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_seconds") > error_after_seconds, "error")
        .when(F.col("age_seconds") > warn_after_seconds, "warn")
        .otherwise("pass"),
    )
