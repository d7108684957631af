"""Each fact report equals its DuckDB statement over the raw tables."""

from __future__ import annotations

import pytest

from starloom.plans import reports
from tests.helpers import assert_same, duck

CASES = [
    ("trips_by_pickup_zone_day", reports.TRIPS_BY_PICKUP_ZONE_DAY_SQL),
    ("revenue_by_borough_hour", reports.REVENUE_BY_BOROUGH_HOUR_SQL),
    ("od_flow_matrix", reports.OD_FLOW_MATRIX_SQL),
    ("top_od_pairs_per_day", reports.TOP_OD_PAIRS_PER_DAY_SQL),
    ("payment_mix_by_day", reports.PAYMENT_MIX_BY_DAY_SQL),
    ("tip_share_by_payment_type", reports.TIP_SHARE_BY_PAYMENT_TYPE_SQL),
    ("fare_per_mile_by_rate_code", reports.FARE_PER_MILE_BY_RATE_CODE_SQL),
    ("hourly_demand_profile", reports.HOURLY_DEMAND_PROFILE_SQL),
    ("airport_trip_summary", reports.AIRPORT_TRIP_SUMMARY_SQL),
    ("zone_revenue_rank_by_borough", reports.ZONE_REVENUE_RANK_BY_BOROUGH_SQL),
    ("daily_revenue_running_total", reports.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    ("hour_over_hour_demand_change", reports.HOUR_OVER_HOUR_DEMAND_CHANGE_SQL),
    ("revenue_rollup_borough_zone", reports.REVENUE_ROLLUP_BOROUGH_ZONE_SQL),
    ("payment_rate_cube", reports.PAYMENT_RATE_CUBE_SQL),
    ("fare_histogram", reports.FARE_HISTOGRAM_SQL),
    ("vendor_daily_summary", reports.VENDOR_DAILY_SUMMARY_SQL),
    ("passenger_count_distribution", reports.PASSENGER_COUNT_DISTRIBUTION_SQL),
    ("refund_rides", reports.REFUND_RIDES_SQL),
    ("fact_with_zone_names", reports.FACT_WITH_ZONE_NAMES_SQL),
    ("fact_missing_pickup_location", reports.FACT_MISSING_PICKUP_LOCATION_SQL),
    ("fact_record_predicate_filter", reports.FACT_RECORD_PREDICATE_FILTER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, name, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(getattr(reports, name)(spark, tables), duck(tables), sql)
