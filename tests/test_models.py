"""Each model against an independent DuckDB statement of its result."""

import pytest

from farebox.plans import sql as ref
from farebox.plans.models import Models
from tests.oracle import assert_same, duck

MODEL_SQL = {
    "stg_cities": ref.STG_CITIES_SQL,
    "stg_drivers": ref.STG_DRIVERS_SQL,
    "stg_driver_status_events": ref.STG_DRIVER_STATUS_EVENTS_SQL,
    "stg_riders": ref.STG_RIDERS_SQL,
    "stg_trips": ref.STG_TRIPS_SQL,
    "stg_payments": ref.STG_PAYMENTS_SQL,
    "int_payments": ref.INT_PAYMENTS_SQL,
    "int_trips": ref.INT_TRIPS_SQL,
    "int_drivers": ref.INT_DRIVERS_SQL,
    "int_riders": ref.INT_RIDERS_SQL,
    "dim_city": ref.DIM_CITY_SQL,
    "dim_driver": ref.DIM_DRIVER_SQL,
    "dim_rider": ref.DIM_RIDER_SQL,
    "dim_date": ref.DIM_DATE_SQL,
    "fct_trips": ref.FCT_TRIPS_SQL,
}


@pytest.mark.parametrize("name", list(MODEL_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_model_matches_reference_sql(spark, name, which, request):
    raw_dir = request.getfixturevalue(which)
    models = Models(spark, raw_dir)
    assert_same(models.table(name), duck(raw_dir), MODEL_SQL[name])
