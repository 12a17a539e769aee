"""Builders for small inputs used across the tests."""

from __future__ import annotations

import math
from decimal import Decimal

from supplyscope.sources.inputs import INPUT_COLUMNS

TABLE_COLUMNS = {t: list(cols) for t, cols in INPUT_COLUMNS.items()}


def make_input(spark, table, rows):
    """A raw input from tuples in the table's required-column order."""
    cols = TABLE_COLUMNS[table]
    schema = ", ".join(f"`{c}` {INPUT_COLUMNS[table][c]}" for c in cols)
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def make_inputs(spark, **tables):
    """All six inputs; tables not given are empty."""
    return {t: make_input(spark, t, tables.get(t, [])) for t in INPUT_COLUMNS}


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    return v


def rows_of(df, places=6):
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=key)
