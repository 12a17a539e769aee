"""Queries without reference SQL, checked against plain Python over the real tables."""

import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from supplyscope import jobs
from supplyscope.sources.inputs import INPUT_TABLES

MEASURES = {
    "Quantity", "Dollars", "PurchasePrice", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax",
    "Price", "Volume", "Freight", "onHand",
}
DATES = {"PODate", "ReceivingDate", "InvoiceDate"}
DATE_FORM = re.compile(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?")
SPACE = re.compile(r"^[\t\n\x0b\f\r\x1c-\x1f \x85   -     　]*$")


def blank(v):
    return v is None or (isinstance(v, str) and SPACE.match(v) is not None)


def bad_measure(v):
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return True
    return not d.is_finite()


def bad_date(v):
    import datetime

    if not DATE_FORM.fullmatch(v):
        return True
    try:
        datetime.datetime.fromisoformat(v)
    except ValueError:
        return True
    return False


def test_quality_report_matches_python(spark, small_dir):
    got = {(r.table_name, r.column_name): (r.rows, r.null_or_blank, r.unparseable)
           for r in jobs.raw_input_quality_report(spark, small_dir).collect()}
    for table in INPUT_TABLES:
        data = pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()
        for col in pq.read_schema(f"{small_dir}/{table}.parquet").names:
            values = [row[col] for row in data]
            nb = sum(1 for v in values if blank(v))
            bad = 0
            if col in MEASURES:
                bad = sum(1 for v in values if not blank(v) and bad_measure(v))
            elif col in DATES:
                bad = sum(1 for v in values if not blank(v) and bad_date(v))
            assert got[(table, col)] == (len(values), nb, bad), (table, col)


def test_vendor_groups_match_union_find_on_price_list(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/purchase_prices.parquet", columns=["VendorNumber", "Brand"]).to_pylist()
    pairs = {(r["VendorNumber"], r["Brand"]) for r in rows if r["VendorNumber"] is not None and r["Brand"] is not None}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_brand = {}
    for v, b in pairs:
        find(v)
        by_brand.setdefault(b, set()).add(v)
    for vs in by_brand.values():
        vs = sorted(vs)
        for v in vs[1:]:
            a, c = find(vs[0]), find(v)
            if a != c:
                parent[max(a, c)] = min(a, c)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.VendorNumber: (r.GroupId, r.GroupSize) for r in jobs.vendor_brand_overlap_groups(spark, small_dir).collect()}
    assert got == expected
