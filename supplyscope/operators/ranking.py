"""Exact ranks and quantiles without a single-task window.

A window ordered over a whole table runs in one task. These operators get
the same exact answers with work spread over the cluster:

1. count each distinct value (a hash aggregation; a value held by many rows
   is one row here, so hot values cost nothing extra);
2. cut the distinct values into ordered ranges at approximate quantile
   bounds (a sketch of at most ``ranges - 1`` numbers per group, broadcast to
   the tasks);
3. take running counts inside each range with a window partitioned by range;
4. add the total of all earlier ranges, from a window over one row per range.

The result gives, for every distinct value, how many rows and how many
distinct values lie strictly below it. Percentile ranks, dense ranks and
interpolated quantiles all follow exactly from those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.session import materialize

DEFAULT_RANGES = 64
SKETCH_ACCURACY = 10_000


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, int(ranges))
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_RANGES))
    return max(1, int(conf))


def value_positions(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Distinct values of ``value`` (per ``by`` group) with their positions.

    Columns: ``by``, ``value``, ``cnt`` (rows holding the value), ``below``
    (rows with a smaller value), ``distinct_below`` (distinct smaller
    values), ``n`` (rows in the group) and ``n_distinct``. Null values are
    left out.

    The range bounds come from a one-row-per-group sketch (at most
    ``ranges - 1`` numbers each) that is broadcast to the tasks; ``by`` must
    therefore name few groups, such as metric names. The values with their
    ranges are written once to the shared checkpoint folder, so the running
    counts and the range totals always read the same range assignment.
    """
    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    k = _range_count(df, ranges)
    probs = [i / k for i in range(1, k)] or [0.5]
    sketch = counts.groupBy(*by).agg(F.percentile_approx(value, probs, SKETCH_ACCURACY).alias("_bounds"))
    ranged = counts.join(F.broadcast(sketch), by) if by else counts.crossJoin(F.broadcast(sketch))
    range_index = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))
    # The range of each value is written once: both the running counts and
    # the per-range totals read the same assignment, whatever the sketch
    # would give if it were evaluated again.
    ranged = materialize(ranged.select(*by, value, "cnt", range_index.alias("_range")), "value_ranges")

    in_range = Window.partitionBy(*by, "_range").orderBy(value)
    local = ranged.select(
        *by,
        value,
        "cnt",
        "_range",
        (F.sum("cnt").over(in_range) - F.col("cnt")).alias("_below_local"),
        (F.row_number().over(in_range) - 1).alias("_distinct_local"),
    )
    totals = ranged.groupBy(*by, "_range").agg(
        F.sum("cnt").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    # One row per range: the window over ranges is bounded by the range count.
    earlier = Window.partitionBy(*by).orderBy("_range")
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_range",
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_rows_before"),
        (F.sum("_distinct").over(earlier) - F.col("_distinct")).alias("_distinct_before"),
        F.sum("_rows").over(whole).alias("n"),
        F.sum("_distinct").over(whole).alias("n_distinct"),
    )
    # Offsets hold one row per (group, range): at most groups x ranges rows.
    joined = local.join(F.broadcast(offsets), [*by, "_range"], "inner")
    return joined.select(
        *by,
        value,
        F.col("cnt").cast("bigint").alias("cnt"),
        (F.col("_rows_before") + F.col("_below_local")).cast("bigint").alias("below"),
        (F.col("_distinct_before") + F.col("_distinct_local")).cast("bigint").alias("distinct_below"),
        F.col("n").cast("bigint").alias("n"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
    )


def average_rank_numerator(descending: bool = False) -> Column:
    """``2 x`` the mean 1-based position of a value's tie group.

    An expression over the columns of :func:`value_positions`.

    For ascending order the tie group of a value with ``below`` smaller rows
    and ``cnt`` ties spans positions ``below + 1 .. below + cnt``, so twice
    its mean is ``2 * below + cnt + 1``. Descending order counts the larger
    rows instead. Dividing by ``2 n`` gives the average percentile rank.
    """
    before = (F.col("n") - F.col("below") - F.col("cnt")) if descending else F.col("below")
    return 2 * before + F.col("cnt") + 1


def dense_rank_desc() -> Column:
    """Dense rank with 1 for the largest value, over :func:`value_positions` columns."""
    return F.col("n_distinct") - F.col("distinct_below")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` (per ``by`` group).

    The quantile at probability ``q`` of ``n`` sorted values sits at 1-based
    position ``h = 1 + q (n - 1)``; it is ``v[floor h] + (h - floor h) *
    (v[ceil h] - v[floor h])``. One output column per entry of
    ``probabilities``; nulls when the group has no values. With no ``by`` the
    result always has exactly one row.
    """
    by = list(by)
    pos = value_positions(df, value, by, ranges)
    groups = pos.select(*by, "n").distinct()
    wanted = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("q")) for name, q in probabilities.items()]
    )
    targets = (
        groups.select(*by, "n", F.explode(wanted).alias("t"))
        .select(
            *by,
            F.col("t.name").alias("name"),
            (F.lit(1.0) + F.col("t.q") * (F.col("n") - 1)).alias("h"),
        )
        .withColumn("lo", F.floor("h").cast("bigint"))
        .withColumn("hi", F.ceil("h").cast("bigint"))
    )
    # Each target position falls in exactly one tie group: below < k <= below + cnt.
    # Targets are groups x probabilities rows, so they are broadcast.
    p = pos.alias("p")
    t = F.broadcast(targets).alias("t")
    cond_by = [F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}")) for c in by]

    def at(position: str) -> Column:
        c = (F.col("p.below") < F.col(f"t.{position}")) & (F.col(f"t.{position}") <= F.col("p.below") + F.col("p.cnt"))
        for x in cond_by:
            c = c & x
        return c

    lo = t.join(p, at("lo"), "inner").select(
        *[F.col(f"t.{c}") for c in by], "t.name", "t.h", "t.lo", F.col(f"p.{value}").cast("double").alias("vlo")
    )
    hi = t.join(p, at("hi"), "inner").select(
        *[F.col(f"t.{c}") for c in by], F.col("t.name").alias("name"), F.col(f"p.{value}").cast("double").alias("vhi")
    )
    lo_k = lo.alias("l")
    hi_k = hi.alias("r")
    cond = F.col("l.name") == F.col("r.name")
    for c in by:
        cond = cond & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    both = lo_k.join(hi_k, cond, "inner").select(
        *[F.col(f"l.{c}").alias(c) for c in by],
        F.col("l.name").alias("name"),
        (F.col("l.vlo") + (F.col("l.h") - F.col("l.lo")) * (F.col("r.vhi") - F.col("l.vlo"))).alias("qv"),
    )
    pivoted = both.groupBy(*by).agg(
        *[F.max(F.when(F.col("name") == name, F.col("qv"))).alias(name) for name in probabilities]
    )
    if by:
        return pivoted
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(pivoted.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
