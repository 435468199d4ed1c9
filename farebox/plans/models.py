"""Lazy wiring of every model for one folder of raw tables.

``Models(spark, raw_dir).fct_trips`` builds the fact from the raw trips and
payments, and so on. Each model is built once per ``Models`` object and
shared by the reports that use it, so one Spark plan can reuse a subplan
(Spark reuses identical exchanges within a query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import intermediate as inter
from farebox.plans import marts
from farebox.plans import staging as stg
from farebox.session import configure, scratch_path
from farebox.sources.catalog import publish_table, publish_view
from farebox.sources.raw import RawTables


class Models:
    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str | None = None,
        raw: dict[str, DataFrame] | None = None,
        keep=None,
        keep_only=None,
    ):
        """``keep``, when given, is applied to every model as it is built
        (for example ``persist``, or storing it with
        ``farebox.session.materialize``) so that models read by several
        later steps are computed once; ``keep_only`` limits it to the named
        models."""
        self.spark = configure(spark)
        self._keep = keep
        self._keep_only = set(keep_only) if keep_only is not None else None
        self.kept: list[DataFrame] = []
        if raw is None:
            if raw_dir is None:
                raise ValueError("give raw_dir or raw tables")
            raw = RawTables(spark, raw_dir)
        self.raw = raw

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        if self._keep is None or (self._keep_only is not None and name not in self._keep_only):
            return df
        kept = self._keep(df)
        self.kept.append(kept)
        return kept

    def release(self) -> None:
        """Unpersist every model kept by ``keep``."""
        for df in self.kept:
            df.unpersist()
        self.kept.clear()

    @cached_property
    def stg_cities(self) -> DataFrame:
        return self._hold("stg_cities", stg.stg_cities(self.raw["cities_raw"]))

    @cached_property
    def stg_drivers(self) -> DataFrame:
        return self._hold("stg_drivers", stg.stg_drivers(self.raw["drivers_raw"]))

    @cached_property
    def stg_driver_status_events(self) -> DataFrame:
        return self._hold("stg_driver_status_events", stg.stg_driver_status_events(self.raw["driver_status_events_raw"]))

    @cached_property
    def stg_riders(self) -> DataFrame:
        return self._hold("stg_riders", stg.stg_riders(self.raw["riders_raw"]))

    @cached_property
    def stg_trips(self) -> DataFrame:
        return self._hold("stg_trips", stg.stg_trips(self.raw["trips_raw"]))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._hold("stg_payments", stg.stg_payments(self.raw["payments_raw"]))

    @cached_property
    def int_payments(self) -> DataFrame:
        return self._hold("int_payments", inter.int_payments(self.stg_payments))

    @cached_property
    def int_trips(self) -> DataFrame:
        return self._hold("int_trips", inter.int_trips(self.stg_trips, self.int_payments))

    @cached_property
    def int_drivers(self) -> DataFrame:
        return self._hold("int_drivers", inter.int_drivers(self.stg_drivers, self.int_trips))

    @cached_property
    def int_riders(self) -> DataFrame:
        return self._hold("int_riders", inter.int_riders(self.stg_riders, self.int_trips))

    @cached_property
    def dim_city(self) -> DataFrame:
        return self._hold("dim_city", marts.dim_city(self.stg_cities))

    @cached_property
    def dim_driver(self) -> DataFrame:
        return self._hold("dim_driver", marts.dim_driver(self.int_drivers))

    @cached_property
    def dim_rider(self) -> DataFrame:
        return self._hold("dim_rider", marts.dim_rider(self.int_riders))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._hold("dim_date", marts.dim_date(self.spark))

    @cached_property
    def fct_trips(self) -> DataFrame:
        return self._hold("fct_trips", marts.fct_trips(self.int_trips))


STAGING_MODELS = [
    "stg_cities", "stg_drivers", "stg_driver_status_events", "stg_riders", "stg_trips",
    "stg_payments",
]
INTERMEDIATE_MODELS = ["int_payments", "int_trips", "int_drivers", "int_riders"]
MART_MODELS = ["dim_city", "dim_driver", "dim_rider", "dim_date", "fct_trips"]


def _runner(name: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        df = Models(spark, raw_dir).table(name)
        if name in MART_MODELS:
            # Marts are stored tables: write, then serve the stored rows.
            path = publish_table(df, name, scratch_path(spark, "marts"))
            return spark.read.parquet(path)
        return publish_view(df, name)

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Build the ``{name}`` model from the raw tables in ``raw_dir``."
    return run


run_stg_cities = _runner("stg_cities")
run_stg_drivers = _runner("stg_drivers")
run_stg_driver_status_events = _runner("stg_driver_status_events")
run_stg_riders = _runner("stg_riders")
run_stg_trips = _runner("stg_trips")
run_stg_payments = _runner("stg_payments")
run_int_payments = _runner("int_payments")
run_int_trips = _runner("int_trips")
run_int_drivers = _runner("int_drivers")
run_int_riders = _runner("int_riders")
run_dim_city = _runner("dim_city")
run_dim_driver = _runner("dim_driver")
run_dim_rider = _runner("dim_rider")
run_dim_date = _runner("dim_date")
run_fct_trips = _runner("fct_trips")
