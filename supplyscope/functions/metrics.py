"""Metric expressions: guarded ratios, clipping, tiering and rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"

# Performance tiers: a score belongs to the first tier whose upper edge it
# does not exceed (right-closed bins); scores above the last edge are the top
# tier.
TIER_EDGES: tuple[tuple[float, str], ...] = (
    (35.0, "Critical"),
    (60.0, "Watchlist"),
    (80.0, "Stable"),
)
TOP_TIER = "High Impact"
TIER_ORDER: tuple[str, ...] = ("High Impact", "Stable", "Watchlist", "Critical")


def as_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def money(c: Column | str) -> Column:
    """A measure sum as ``decimal(38, 4)``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY_TYPE)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double when the denominator is > 0, else 0.

    Zero and negative denominators both give 0. The division is done in
    double so decimal scale limits never truncate the result.
    """
    return F.when(denominator > 0, as_double(numerator) / as_double(denominator)).otherwise(
        F.lit(0.0)
    )


def clip_at_zero(c: Column) -> Column:
    """The value floored at zero."""
    return F.greatest(c, F.lit(0))


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round to ``places`` with halves away from zero, returned as double.

    The value is first fixed to ten decimals, so a double such as 12.345
    rounds as the decimal it stands for rather than as its binary expansion.
    """
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` with exact halves to even, returned as double."""
    return F.bround(c.cast("decimal(38,10)"), places).cast("double")


def tier_from_score_numerator(
    numerator: Column,
    population: Column,
    edges: Sequence[tuple[float, str]] = TIER_EDGES,
    top: str = TOP_TIER,
) -> Column:
    """Tier of a score held exactly as ``numerator / (2 * population)``.

    ``score <= edge`` is tested as ``numerator <= 2 * edge * population`` in
    exact decimal arithmetic, so scores that sit on an edge are never split by
    floating-point noise.
    """
    expr = None
    for edge, label in edges:
        bound = F.lit(edge).cast("decimal(20,6)") * 2 * population.cast("decimal(20,0)")
        cond = numerator.cast("decimal(38,6)") <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))
