"""Running totals: restart without loss or double counting, small writes, whole tables for readers."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import make_inputs, rows_of
from supplyscope import jobs
from supplyscope.operators.summaries import KEY, sales_summary, vendor_freight
from supplyscope.streaming import summaries as ST
from supplyscope.streaming import totals as RT


def split_into_files(spark, src, dest, table, parts):
    df = spark.read.parquet(f"{src}/{table}.parquet")
    df.repartition(parts).write.parquet(f"{dest}/{table}.parquet")
    return sorted(p for p in os.listdir(f"{dest}/{table}.parquet") if p.endswith(".parquet"))


def test_running_sales_summary_survives_restart(spark, small_dir, scratch):
    files = split_into_files(spark, small_dir, f"{scratch}/all", "store_sales", 4)
    live = f"{scratch}/live"
    os.makedirs(f"{live}/store_sales.parquet")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for i, name in enumerate(files):
        os.link(f"{scratch}/all/store_sales.parquet/{name}", f"{live}/store_sales.parquet/{name}")
        if i in (1, 3):
            stream = ST.stream_input(spark, live, "store_sales", max_files_per_trigger=1)
            RT.keep_totals(stream, ST.running_sales_summary, KEY, table, ckpt).awaitTermination()
    got = ST.in_money(RT.read_totals(spark, table, KEY))
    expected = sales_summary(spark.read.parquet(f"{small_dir}/store_sales.parquet")).drop("VendorName", "Description")
    assert rows_of(got) == rows_of(expected)


def test_daily_revenue_counts_every_dated_row(spark, small_dir):
    got = jobs.streaming_daily_vendor_revenue(spark, small_dir).agg(F.sum("Lines")).collect()[0][0]
    expected = spark.read.parquet(f"{small_dir}/store_sales.parquet").where(F.col("SalesDate").isNotNull()).count()
    assert got == expected


def test_streaming_freight_counts_an_order_of_several_batches_once(spark, small_dir, scratch):
    split_into_files(spark, small_dir, f"{scratch}/all", "vendor_invoices", 3)
    keys = ["VendorNumber", "PONumber"]
    for _ in range(2):
        stream = ST.stream_input(spark, f"{scratch}/all", "vendor_invoices", max_files_per_trigger=1)
        RT.keep_totals(stream, ST.freight_partials, keys, f"{scratch}/orders", f"{scratch}/ckpt").awaitTermination()
    got = ST.freight_by_vendor(RT.read_totals(spark, f"{scratch}/orders", keys))
    expected = vendor_freight(spark.read.parquet(f"{small_dir}/vendor_invoices.parquet")).drop("VendorName")
    assert rows_of(got) == rows_of(expected)


def test_totals_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(RT, "FANOUT", 3)
    monkeypatch.setattr(RT, "TOP_LEVEL", 1)
    store, expected = f"{scratch}/store", {}
    assert RT.read_totals(spark, store, ["k"]) is None
    for batch in range(14):
        rows = [(None if batch % 4 == 0 else batch % 4, Decimal(batch), 1), (100 + batch, Decimal("0.5"), 1)]
        for k, x, n in rows:
            old = expected.get(k, (0, 0))
            expected[k] = (old[0] + x, old[1] + n)
        before = RT.read_totals(spark, store, ["k"])
        totals = spark.createDataFrame(rows, "k long, x decimal(20,4), n long").coalesce(1)
        assert RT.add_batch(totals, store, ["k"], batch)
        assert not RT.add_batch(totals, store, ["k"], batch)  # the same batch after a stop
        assert {r.k: (r.x, r.n) for r in RT.read_totals(spark, store, ["k"]).collect()} == expected
        if before is not None:  # a reader that started earlier still sees its version whole
            assert before.agg(F.sum("n")).first()[0] == 2 * batch
    parts = RT._versions(spark, store)[-1]["parts"]
    assert len(parts) <= (RT.FANOUT - 1) * RT.TOP_LEVEL + 1
    assert len(os.listdir(f"{store}/parts")) <= len(parts) + 2 * RT.KEPT_VERSIONS
    assert len(os.listdir(f"{store}/versions")) == RT.KEPT_VERSIONS


def test_a_batch_writes_only_its_own_keys(spark, scratch):
    store = f"{scratch}/store"
    RT.add_batch(spark.range(1000).select(F.col("id").alias("k"), F.lit(1).alias("n")), store, ["k"], 0)
    RT.add_batch(spark.createDataFrame([(7, 5)], "k long, n int"), store, ["k"], 1)
    assert spark.read.parquet(f"{store}/parts/1").count() == 1
    assert RT.read_totals(spark, store, ["k"]).where("k = 7").first().n == 6


def test_half_written_batch_is_not_seen_and_is_applied_again(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    one = spark.createDataFrame([(1, 1)], "k long, n int")
    RT.add_batch(one, store, ["k"], 0)
    with monkeypatch.context() as stop:
        stop.setattr(RT.json, "dumps", lambda v: 1 / 0)  # stops after the part, before the version
        try:
            RT.add_batch(one, store, ["k"], 1)
        except ZeroDivisionError:
            pass
    assert RT.read_totals(spark, store, ["k"]).first().n == 1
    assert RT.add_batch(one, store, ["k"], 1)
    assert RT.read_totals(spark, store, ["k"]).first().n == 2


def write_batch(spark, folder, **tables):
    for name, df in make_inputs(spark, **tables).items():
        if name in ("purchases", "store_sales", "vendor_invoices"):
            df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_live_profit_counts_freight_once_its_vendor_trades(spark, scratch):
    from helpers import TABLE_COLUMNS

    def row(table, **values):
        return tuple(values.get(c) for c in TABLE_COLUMNS[table])

    live, state = f"{scratch}/live", f"{scratch}/state"
    write_batch(
        spark, live,
        purchases=[row("purchases", VendorNumber=1, Dollars="60")],
        store_sales=[row("store_sales", VendorNo=1, SalesDollars="100"), row("store_sales", VendorNo=None, SalesDollars="8")],
        vendor_invoices=[row("vendor_invoices", VendorNumber=v, Freight=f) for v, f in ((1, "15"), (2, "3"), (None, "1"))],
    )
    first = {r.VendorNumber: tuple(map(float, r[1:])) for r in jobs.live_vendor_profit(spark, live, state).collect()}
    assert first == {1: (100, 60, 15, 25, 25), None: (8, 0, 1, 8, 100)}
    write_batch(spark, live, purchases=[row("purchases", VendorNumber=2, Dollars="10"), row("purchases", VendorNumber=1, Dollars="x")])
    second = {r.VendorNumber: tuple(map(float, r[1:])) for r in jobs.live_vendor_profit(spark, live, state).collect()}
    assert second == first | {2: (0, 10, 3, -13, 0)}
