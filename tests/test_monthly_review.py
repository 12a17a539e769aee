"""The monthly review against the yearly chain run on what was known at each month's end."""

import pytest
from supplyscope import jobs

FIGURES = ["VendorNumber", "Revenue", "AdjustedProfit", "InventoryAtRisk", "PerformanceScore", "PerformanceTier", "RiskScore", "WatchlistReason"]


@pytest.fixture(scope="module")
def review(spark, small_dir):
    return jobs.monthly_vendor_review(spark, small_dir).cache()


def test_previous_tiers(review):
    tiers = {(r.Month.month, r.VendorNumber): r.PerformanceTier for r in review.collect()}
    assert len({m for m, _ in tiers}) == 12
    assert all(r.PreviousTier == tiers.get((r.Month.month - 1, r.VendorNumber)) for r in review.collect())
