"""Stock, list-price and forecast jobs worked out by hand on made-up lines."""

from datetime import date, datetime, timedelta

from helpers import rows_of
from supplyscope.operators.buying import purchase_price_overspend
from supplyscope.operators.forecast import vendor_demand_forecast
from supplyscope.operators.stock_flow import closing_stock_ageing, store_stock_variance

BOUGHT = "Store int, Brand long, ReceivingDate string, Quantity string, Dollars string"
COUNTED = "Store int, Brand long, onHand string"
SOLD = "Store int, Brand long, SalesQuantity string, SalesDate timestamp_ntz"


def test_stock_variance(spark):
    bought = [
        (1, 10, "2025-01-01", "10", "20"),
        (1, 10, "2025-12-31 23:59:59", "5", "10"),
        (1, 10, "2026-01-01", "5", "30"),  # after the span, but part of the unit cost
        (1, 10, "soon", "7", "x"),
        (2, None, "2025-05-05", "-4", "-8"),
    ]
    sold = [(1, 10, "6", datetime(2025, 6, 1)), (1, 10, "-1", datetime(2025, 6, 2)), (1, 10, "2", None), (3, 30, "1", datetime(2025, 6, 1))]
    got = store_stock_variance(
        spark.createDataFrame(bought, BOUGHT),
        spark.createDataFrame(sold, SOLD),
        spark.createDataFrame([(1, 10, "3"), (1, 10, "3")], COUNTED),
        spark.createDataFrame([(1, 10, "12"), (2, None, "1")], COUNTED),
    )
    unit_cost = 60 / 27
    assert rows_of(got) == [
        (1, 10, 6, 15, 5, 16, 12, -4, round(-4 * unit_cost, 6), 2),
        (2, None, 0, -4, 0, -4, 1, 5, 0, 0),
        (3, 30, 0, 0, 1, -1, 0, 1, 0, 0),
    ]


def test_closing_stock_fills_the_latest_receipts(spark):
    bought = [
        (1, 10, "2025-12-01", "10", "10"),
        (1, 10, "2025-12-30", "3", "6"),
        (1, 10, "2025-12-30 08:00:00", "1", "6"),
        (1, 10, "2025-12-31", "-2", "-2"),  # a return is no layer
        (1, 10, "2026-01-01", "50", "50"),
        (1, None, "2025-12-31", "2", "5"),
        (2, 10, "2025-12-31", "2", "5"),
    ]
    counted = [(1, 10, "4"), (1, 10, "5"), (1, None, "6"), (2, 10, "0"), (3, 30, "1")]
    got = closing_stock_ageing(spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(counted, COUNTED))
    assert sorted(rows_of(got), key=str) == sorted(
        [
            (1, 10, date(2025, 12, 30), 4, 1, 12),
            (1, 10, date(2025, 12, 1), 5, 30, 5),
            (1, None, date(2025, 12, 31), 2, 0, 5),
            (1, None, None, 4, None, None),
            (3, 30, None, 1, None, None),
        ],
        key=str,
    )


def test_overspend(spark):
    bought = [
        (1, 10, "10", "50"), (1, 10, "-2", "-10"), (1, 10, "x", "99"), (1, 10, "9", None),
        (2, 10, "1", "3"), (None, 10, "1", "4"), (1, 11, "-1", "-5"), (1, 12, "1", "1"),
    ]
    prices = [(1, 10, "4"), (1, 10, "5"), (1, 10, "0"), (1, 10, "x"), (3, 10, "2"), (None, 10, "8"), (1, 11, "4"), (1, 12, "0")]
    got = purchase_price_overspend(
        spark.createDataFrame(bought, "VendorNumber long, Brand long, Quantity string, Dollars string"),
        spark.createDataFrame(prices, "VendorNumber long, Brand long, PurchasePrice string"),
    )
    assert {tuple(r[:2]): r[2:] for r in rows_of(got)} == {
        (1, 10): (8, 40, 4.5, 2, 4, round(4 / 36 * 100, 4)),
        (2, 10): (1, 3, None, 2, None, None),
        (None, 10): (1, 4, 8, 2, -4, -50),
        (1, 11): (-1, -5, 4, 4, -1, None),
        (1, 12): (1, 1, None, None, None, None),
    }


def test_forecast_repeats_a_steady_week(spark):
    last = datetime(2025, 12, 28)
    # Vendor 1 sells as many units as the weekday's number, vendor 2 only once, vendor 3 long ago.
    days = [last - timedelta(days=k) for k in range(84)]
    sold = [(1, str(d.isoweekday()), d) for d in days] + [(2, "8", last), (3, "5", last - timedelta(days=84)), (1, "9", None), (1, "9", datetime(2052, 1, 1))]
    schema = "VendorNo long, SalesQuantity string, SalesDate timestamp_ntz"
    got = vendor_demand_forecast(spark.createDataFrame(sold, schema), "2025-12-28").collect()
    first = [r for r in got if r.VendorNumber == 1]
    assert sorted(r.Day for r in first) == [date(2025, 12, 29) + timedelta(days=k) for k in range(28)]
    assert all(r.ForecastUnits == r.Day.isoweekday() and (r.TestUnits, r.TestForecastUnits, r.TestErrorPct, r.IgnoredLines) == (112, 112, 0, 2) for r in first)
    second = [r for r in got if r.VendorNumber == 2]
    assert {(r.Day.isoweekday(), r.ForecastUnits) for r in second} == {(w, 1.0 if w == 7 else 0.0) for w in range(1, 8)}
    assert {(r.TestUnits, r.TestErrorPct) for r in second} == {(8, 100)} and len(got) == 56
    assert vendor_demand_forecast(spark.createDataFrame([], schema)).count() == 0
