"""Files of SQL reports over the published tables.

Reports read the published tables by path, in a session of their own, so they
need no raw inputs and leave no views behind.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.plans.refresh import published_session
from supplyscope.session import materialize

# A quoted string or name, a comment, the end of a statement, or any other character.
_TOKEN = re.compile(
    r"""(?P<quoted>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|(?P<comment>--[^\n]*|/\*.*?\*/)|(?P<end>;)|(?P<other>.)""", re.DOTALL
)

#: Result columns that the overview adds up, the first one present.
REVENUE_COLUMNS = ("revenue", "total_revenue")


def default_reports() -> str:
    """The eight vendor performance and cost reports."""
    return files("supplyscope").joinpath("reports/vendor_reports.sql").read_text(encoding="utf-8")


def split_statements(sql: str) -> list[str]:
    """The statements of a SQL file, without comments.

    Semicolons inside quotes and comments end nothing; statements without any
    content don't count.
    """
    statements = [""]
    for token in _TOKEN.finditer(sql):
        if token.lastgroup == "end":
            statements.append("")
        else:
            statements[-1] += " " if token.lastgroup == "comment" else token.group()
    return [s.strip() for s in statements if s.strip()]


def run_report_pack(spark: SparkSession, published_dir: str, out_dir: str, sql: str | None = None) -> DataFrame:
    """Run each statement of ``sql`` and save its rows as CSV with a header under ``out_dir``.

    Report n goes to ``<out_dir>/report_<n>``, in place of an earlier one.
    Returns one row per report: report_no, row_count, and revenue, the sum of
    its revenue column (null without one). Without ``sql`` the
    :func:`default_reports` run. A faulty statement stops the pack; reports
    before it stay saved.
    """
    session = published_session(spark, published_dir)
    totals = []
    for number, statement in enumerate(split_statements(default_reports() if sql is None else sql), start=1):
        result = materialize(session.sql(statement), "report")
        in_order = result.orderBy("_metadata.file_name", "_metadata.row_index")
        in_order.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{out_dir.rstrip('/')}/report_{number}")
        named = {c.lower(): c for c in result.columns}
        column = next((F.col(f"`{named[c]}`") for c in REVENUE_COLUMNS if c in named), F.lit(None))
        totals.append((number, *result.agg(F.count("*"), F.sum(column.cast("decimal(30,10)")).cast("double")).first()))
    return spark.createDataFrame(totals, "report_no bigint, row_count bigint, revenue double")
