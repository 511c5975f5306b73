"""Running a stored SQL text at the billing database itself, over JDBC.

The database plans and runs the text in its own dialect; Spark receives the result table. Spark wraps
the query of a JDBC read as a derived table, which may not begin with ``WITH``. So the text is
handed over in two parts, which Spark's JDBC reader puts together again around its own wrapping:
what comes before the final ``SELECT`` (common table expressions, comments) as ``prepareQuery``, and
the ``SELECT`` itself as ``query``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

#: What may hide a SELECT or a parenthesis (comments, texts, quoted names), and what is looked for.
_MARKS = re.compile(r"""--[^\n]*|/\*.*?\*/|'[^']*'|"[^"]*"|\[[^\]]*\]|[();]|\bselect\b""", re.IGNORECASE | re.DOTALL)


def _bare(part: str) -> str:
    """A part of the text without comments, blanks and semicolons."""
    return re.sub(r"--[^\n]*|/\*.*?\*/|\s|;", "", part, flags=re.DOTALL)


def query_options(sql_text: str) -> dict[str, str]:
    """``prepareQuery`` (if the text needs one) and ``query`` for a text that is one SELECT statement.

    A closing semicolon is left out; the rest is unchanged. Several statements, or none, are an error. As a derived
    table the result must have a name for every column, and SQL Server allows no ORDER BY at its end without TOP.
    """
    depth, start, end = 0, None, len(sql_text)
    for mark in _MARKS.finditer(sql_text):
        token = mark[0].lower()
        depth += (token == "(") - (token == ")")
        if token.startswith(("--", "/*")):
            continue
        if end < len(sql_text):
            raise ValueError("the text has more than one statement")
        if token == "select" and depth == 0 and start is None:
            start = mark.start()
        elif token == ";" and start is not None:
            end = mark.start()
        elif token == ";" and _bare(sql_text[:mark.start()]):
            raise ValueError("the text has more than one statement")
    if start is None or depth:
        raise ValueError("the text is not a complete SELECT statement")
    if _bare(sql_text[end:]):
        raise ValueError("the text has more than one statement")
    # A comment at the end would swallow the wrapping's closing parenthesis.
    options = {"query": sql_text[start:end] + "\n"}
    before = sql_text[:start].lstrip(" \t\r\n;")
    return {"prepareQuery": before, **options} if before else options


def source_side_extract(spark: SparkSession, url: str, sql_text: str, properties: dict[str, str],
                        fetch_size: int = 10_000) -> DataFrame:
    """The result table of ``sql_text``, run by the database at ``url``.

    One connection fetches the rows, ``fetch_size`` at a time, whenever the DataFrame is used: write the result before
    several jobs read it. ``properties`` hold user, password and driver, which appear in no URL, log line or plan.
    """
    return (spark.read.format("jdbc").options(url=url, fetchsize=str(fetch_size), preferTimestampNTZ="true", **query_options(sql_text), **properties)
            .load())
