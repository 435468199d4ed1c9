"""Reports against reference SQL, on the small tables and the odd ones."""

import pytest

from farebox.plans import drivers, history, payments, report_sql as ref, revenue, riders
from tests.oracle import assert_same, duck

CASES = {
    "daily_city_revenue": (revenue.run_daily_city_revenue, ref.DAILY_CITY_REVENUE_SQL),
    "monthly_country_revenue": (revenue.run_monthly_country_revenue, ref.MONTHLY_COUNTRY_REVENUE_SQL),
    "city_trip_kpis": (revenue.run_city_trip_kpis, ref.CITY_TRIP_KPIS_SQL),
    "hourly_demand_profile": (revenue.run_hourly_demand_profile, ref.HOURLY_DEMAND_PROFILE_SQL),
    "fare_estimate_accuracy": (revenue.run_fare_estimate_accuracy, ref.FARE_ESTIMATE_ACCURACY_SQL),
    "surge_by_city_hour": (revenue.run_surge_by_city_hour, ref.SURGE_BY_CITY_HOUR_SQL),
    "payment_method_mix": (revenue.run_payment_method_mix, ref.PAYMENT_METHOD_MIX_SQL),
    "corporate_trip_share": (revenue.run_corporate_trip_share, ref.CORPORATE_TRIP_SHARE_SQL),
    "rolling_7day_city_revenue": (revenue.run_rolling_7day_city_revenue, ref.ROLLING_7DAY_CITY_REVENUE_SQL),
    "month_over_month_city_growth": (revenue.run_month_over_month_city_growth, ref.MONTH_OVER_MONTH_CITY_GROWTH_SQL),
    "weekend_weekday_revenue": (revenue.run_weekend_weekday_revenue, ref.WEEKEND_WEEKDAY_REVENUE_SQL),
    "trips_star_wide": (revenue.run_trips_star_wide, ref.TRIPS_STAR_WIDE_SQL),
    "surge_revenue_uplift": (revenue.run_surge_revenue_uplift, ref.SURGE_REVENUE_UPLIFT_SQL),
    "revenue_by_currency": (revenue.run_revenue_by_currency, ref.REVENUE_BY_CURRENCY_SQL),
    "city_launch_ramp": (revenue.run_city_launch_ramp, ref.CITY_LAUNCH_RAMP_SQL),
    "trip_status_funnel": (revenue.run_trip_status_funnel, ref.TRIP_STATUS_FUNNEL_SQL),
    "stuck_trips": (revenue.run_stuck_trips, ref.STUCK_TRIPS_SQL),
    "top_riders_by_value": (riders.run_top_riders_by_value, ref.TOP_RIDERS_BY_VALUE_SQL),
    "rider_signup_cohorts": (riders.run_rider_signup_cohorts, ref.RIDER_SIGNUP_COHORTS_SQL),
    "rider_retention_cohorts": (riders.run_rider_retention_cohorts, ref.RIDER_RETENTION_COHORTS_SQL),
    "rider_rfm_segments": (riders.run_rider_rfm_segments, ref.RIDER_RFM_SEGMENTS_SQL),
    "rider_first_last_trip": (riders.run_rider_first_last_trip, ref.RIDER_FIRST_LAST_TRIP_SQL),
    "referral_effect": (riders.run_referral_effect, ref.REFERRAL_EFFECT_SQL),
    "driver_rider_repeat_pairs": (riders.run_driver_rider_repeat_pairs, ref.DRIVER_RIDER_REPEAT_PAIRS_SQL),
    "payment_reliability_by_provider": (payments.run_payment_reliability_by_provider, ref.PAYMENT_RELIABILITY_BY_PROVIDER_SQL),
    "double_charge_exposure": (payments.run_double_charge_exposure, ref.DOUBLE_CHARGE_EXPOSURE_SQL),
    "payment_retry_recovery": (payments.run_payment_retry_recovery, ref.PAYMENT_RETRY_RECOVERY_SQL),
    "driver_daily_earnings": (drivers.run_driver_daily_earnings, ref.DRIVER_DAILY_EARNINGS_SQL),
    "top_drivers_by_city": (drivers.run_top_drivers_by_city, ref.TOP_DRIVERS_BY_CITY_SQL),
    "driver_churn_candidates": (drivers.run_driver_churn_candidates, ref.DRIVER_CHURN_CANDIDATES_SQL),
    "driver_rating_bands": (drivers.run_driver_rating_bands, ref.DRIVER_RATING_BANDS_SQL),
    "driver_current_status": (drivers.run_driver_current_status, ref.DRIVER_CURRENT_STATUS_SQL),
    "driver_status_transitions": (drivers.run_driver_status_transitions, ref.DRIVER_STATUS_TRANSITIONS_SQL),
    "hourly_active_drivers": (drivers.run_hourly_active_drivers, ref.HOURLY_ACTIVE_DRIVERS_SQL),
    "driver_online_sessions": (drivers.run_driver_online_sessions, ref.DRIVER_ONLINE_SESSIONS_SQL),
    "driver_daily_online_minutes": (drivers.run_driver_daily_online_minutes, ref.DRIVER_DAILY_ONLINE_MINUTES_SQL),
    "driver_utilization": (drivers.run_driver_utilization, ref.DRIVER_UTILIZATION_SQL),
    "trip_driver_status_at_request": (drivers.run_trip_driver_status_at_request, ref.TRIP_DRIVER_STATUS_AT_REQUEST_SQL),
    "driver_supply_demand_gap": (drivers.run_driver_supply_demand_gap, ref.DRIVER_SUPPLY_DEMAND_GAP_SQL),
    "trip_changelog": (history.run_trip_changelog, ref.TRIP_CHANGELOG_SQL),
    "driver_scd2_history": (history.run_driver_scd2_history, ref.DRIVER_SCD2_HISTORY_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_reference_sql(spark, name, which, request):
    raw_dir = request.getfixturevalue(which)
    run, sql = CASES[name]
    assert_same(run(spark, raw_dir), duck(raw_dir), sql)
