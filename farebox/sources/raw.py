"""The six raw change-capture tables.

A loader appends the rows that changed since its last sync, stamped with the
extraction time, so a key appears once per captured version and nothing is
cleaned. Staging reads these tables by name; the column lists below are the
columns staging needs. A missing column fails the job, extra columns are
ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import utc_instant

LOAD_TIME = "_airbyte_extracted_at"

# Columns each raw table must carry (besides the load time), key first.
RAW_TABLES: dict[str, tuple[str, ...]] = {
    "cities_raw": ("city_id", "country", "city_name", "launch_date"),
    "drivers_raw": (
        "driver_id", "city_id", "vehicle_id", "driver_status", "rating",
        "onboarding_date", "created_at", "updated_at",
    ),
    "driver_status_events_raw": ("event_id", "driver_id", "status", "event_timestamp"),
    "riders_raw": ("rider_id", "country", "referral_code", "signup_date", "created_at"),
    "trips_raw": (
        "trip_id", "rider_id", "driver_id", "city_id", "vehicle_id", "status",
        "payment_method", "actual_fare", "estimated_fare", "surge_multiplier",
        "is_corporate", "requested_at", "pickup_at", "dropoff_at", "created_at",
        "updated_at",
    ),
    "payments_raw": (
        "payment_id", "trip_id", "amount", "fee", "currency", "payment_status",
        "payment_provider", "created_at",
    ),
}

RAW_KEYS: dict[str, str] = {name: cols[0] for name, cols in RAW_TABLES.items()}


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail fast when a required column is absent; extra columns pass."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table}: missing required column(s) {missing}")
    return df


def read_raw(spark: SparkSession, raw_dir: str, name: str, check: bool = True) -> DataFrame:
    """Scan one raw table stored as Parquet under ``raw_dir``."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown raw table {name!r}")
    df = spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    if check:
        require_columns(df, RAW_TABLES[name] + (LOAD_TIME,), name)
    return df


@dataclass
class RawTables:
    """Lazy access to the six raw tables of one folder."""

    spark: SparkSession
    raw_dir: str
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.raw_dir, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_TABLES}


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Extract one operational table over JDBC, split into ``partitions``
    parallel range reads on the integer ``key`` between ``lower`` and
    ``upper`` (rows outside the range go to the first and last reads, so
    nothing is lost). The result is an extract to pass to ``land``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def land(raw: DataFrame | None, extract: DataFrame, extracted_at) -> DataFrame:
    """Stamp an extract with its extraction time and append it to a raw table.

    ``raw`` is the existing raw table (or None for the first load). The
    extract must carry exactly the raw table's columns other than the load
    time; every extract row is kept as it is, repeats and NULL keys included.
    Returns the raw table after landing. Writing it is the caller's choice;
    ``land_into`` appends to a Parquet folder.
    """
    stamp = utc_instant(extracted_at)
    if raw is None:
        return extract.withColumn(LOAD_TIME, stamp)
    cols = [c for c in raw.columns if c != LOAD_TIME]
    missing = [c for c in cols if c not in extract.columns]
    extra = [c for c in extract.columns if c not in cols]
    if missing or extra:
        raise ValueError(f"extract columns differ from the raw table: missing {missing}, extra {extra}")
    stamped = extract.select(
        *[F.col(c).cast(raw.schema[c].dataType).alias(c) for c in cols],
        stamp.alias(LOAD_TIME),
    ).select(*raw.columns)
    return raw.unionByName(stamped)
