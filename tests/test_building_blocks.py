"""Building-block jobs against reference SQL."""

import pytest

from farebox.plans import building_blocks as bb
from farebox.plans import building_blocks_sql as ref
from tests.oracle import assert_same, duck

NAMES = [
    "source_scan", "date_spine", "publish_view", "publish_table", "drop_null_keys", "conform_columns",
    "latest_per_key", "normalize_text", "net_revenue", "trip_duration", "payment_fraud_flags",
    "extreme_surge", "check_not_null", "check_unique", "check_accepted_values", "check_relationships",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_block_matches_reference_sql(spark, name, which, request):
    raw_dir = request.getfixturevalue(which)
    assert_same(getattr(bb, name)(spark, raw_dir), duck(raw_dir), getattr(ref, f"{name.upper()}_SQL"))
