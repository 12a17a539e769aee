"""Tables kept by delivery against a full refresh of everything delivered."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from supplyscope import jobs
from supplyscope.plans import deliveries
from supplyscope.plans.deliveries import LINE_TABLES, apply_delivery, current_version, read_delivered
from supplyscope.plans.refresh import PUBLISHED_TABLES, vendor_analytics_tables


def test_two_deliveries_equal_a_full_refresh(spark, small_dir, scratch, monkeypatch):
    inputs = jobs.raw_inputs(spark, small_dir)
    vendor = {"store_sales": "VendorNo"}
    # the second delivery has lines of a few vendors only, and a few of an order that came before
    few = {t: F.col(vendor.get(t, "VendorNumber")) % 9 == 4 for t in LINE_TABLES}
    later = {t: inputs[t].where(few[t] & (F.hash(*inputs[t].columns[:10]) % 2 == 0)) for t in LINE_TABLES}
    first = {t: inputs[t].where(~F.coalesce(few[t], F.lit(False)) | (F.hash(*inputs[t].columns[:10]) % 2 != 0)) for t in LINE_TABLES}
    with pytest.raises(ValueError, match="must bring"):
        apply_delivery(spark, scratch, "early", first)
    assert apply_delivery(spark, scratch, "one", inputs | first) > 10
    before, version = rows_of(read_delivered(spark, scratch, "vendor_tier_summary")), current_version(spark, scratch)

    with monkeypatch.context() as broken:  # a stop before the switch leaves the old tables in place
        broken.setattr(deliveries, "published_tables", lambda tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_delivery(spark, scratch, "two", later)
    assert current_version(spark, scratch) == version and rows_of(read_delivered(spark, scratch, "vendor_tier_summary")) == before

    touched = apply_delivery(spark, scratch, "two", later)
    now = current_version(spark, scratch)
    assert 0 < touched < 10 and now["applied"] == ["one", "two"]
    assert sum(now["rows"][b] == path for b, path in version["rows"].items()) >= len(version["rows"]) - touched
    assert apply_delivery(spark, scratch, "two", later) == 0 and current_version(spark, scratch) == now
    wanted = vendor_analytics_tables(inputs)
    for name in PUBLISHED_TABLES:
        assert rows_of(read_delivered(spark, scratch, name)) == rows_of(wanted[name]), name
