"""Distributed exact ranks and quantiles against brute force."""

import random

import pytest

from supplyscope.operators.ranking import exact_quantiles, value_positions


def brute_positions(values):
    out = {}
    for v in set(values):
        out[v] = (
            sum(1 for x in values if x == v),
            sum(1 for x in values if x < v),
            len({x for x in values if x < v}),
        )
    return out


@pytest.mark.parametrize("ranges", [None, 1, 4, 16])
def test_value_positions_match_brute_force(spark, ranges):
    rnd = random.Random(7)
    # Many ties, a hot value and negative numbers.
    values = [rnd.choice([0.0, 0.0, 0.0, 1.5, -2.0]) for _ in range(300)] + [rnd.uniform(-50, 50) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: (r.cnt, r.below, r.distinct_below, r.n, r.n_distinct)
           for r in value_positions(df, "v", ranges=ranges).collect()}
    brute = brute_positions(values)
    assert set(got) == set(brute)
    for v, (cnt, below, dbelow) in brute.items():
        assert got[v][:3] == (cnt, below, dbelow)
        assert got[v][3:] == (len(values), len(set(values)))


def test_value_positions_by_group(spark):
    rows = [("a", float(i % 7)) for i in range(50)] + [("b", float(i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): (r.cnt, r.below) for r in value_positions(df, "v", by=["g"], ranges=3).collect()}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g]
        for v, (cnt, below, _) in brute_positions(vals).items():
            assert got[(g, v)] == (cnt, below)


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,)], "v double")
    q = exact_quantiles(df, "v", {"p75": 0.75, "p90": 0.9}, ranges=2).collect()[0]
    assert q.p75 == pytest.approx(22.5) and q.p90 == pytest.approx(27.0)


def test_quantiles_of_empty_input_are_null(spark):
    df = spark.createDataFrame([], "v double")
    q = exact_quantiles(df, "v", {"p50": 0.5}).collect()
    assert len(q) == 1 and q[0].p50 is None


def test_quantiles_against_numpy_like_definition(spark):
    rnd = random.Random(3)
    values = sorted(rnd.uniform(0, 100) for _ in range(101))
    df = spark.createDataFrame([(v,) for v in values], "v double")
    q = exact_quantiles(df, "v", {"a": 0.25, "b": 0.9}, ranges=8).collect()[0]

    def interp(p):
        h = p * (len(values) - 1)
        lo = int(h)
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (h - lo) * (values[hi] - values[lo])

    assert q.a == pytest.approx(interp(0.25)) and q.b == pytest.approx(interp(0.9))
