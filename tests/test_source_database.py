"""What is sent to the billing database: range conditions and stored statements, checked without a connection."""

from __future__ import annotations

import random

import duckdb
import pytest

from labrecon.sources.jdbc import range_predicates
from labrecon.sources.source_query import query_options


def test_ranges_hold_equally_many_rows():
    """Made-up ids: most stand close together, the rest far apart, and some rows have none."""
    rng = random.Random(1)
    ids = [*range(50_000), *(rng.randrange(10**12) for _ in range(50_000))]
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?::BIGINT[]) AS id", [[*ids, None, None]])
    conditions = range_predicates("id", rng.sample(ids, 10_000), 16)
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchone()[0] for c in conditions]
    assert len(counts) == 16 and sum(counts) == 100_002
    assert max(counts) < 1.3 * 100_000 / 16 and min(counts) > 0.7 * 100_000 / 16


@pytest.mark.parametrize("sample, ranges", [([], 1), ([7], 1), ([7] * 50, 1), ([7] * 50 + [9] * 50, 2), ([1, 2, 3], 3)])
def test_ranges_of_few_ids(sample, ranges):
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest([0, 1, 2, 3, 7, 7, 8, 9, 10, NULL]) AS id")
    conditions = range_predicates("id", sample, 8)
    assert len(conditions) == ranges
    assert sum(con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchone()[0] for c in conditions) == 10


CTE = """-- select; this is a comment (
;WITH a ("select (") AS (SELECT 'it''s (' AS x), [b)] AS (SELECT x FROM a)
"""


@pytest.mark.parametrize("text, before, query", [
    ("SELECT 1 AS x", None, "SELECT 1 AS x"),
    ("select 1 AS x; -- done;\n", None, "select 1 AS x"),
    (CTE + "SELECT x FROM [b)] UNION ALL SELECT x FROM a -- end", CTE, "SELECT x FROM [b)] UNION ALL SELECT x FROM a -- end"),
    ("WITH t AS (SELECT 2 AS n) SELECT (SELECT n FROM t) AS n FROM t ;", "WITH t AS (SELECT 2 AS n) ", "SELECT (SELECT n FROM t) AS n FROM t "),
])
def test_statement_parts(text, before, query):
    options = query_options(text)
    assert options.pop("query") == query + "\n"
    assert options == ({"prepareQuery": before} if before else {})


def test_wrapped_statement_gives_the_rows_of_the_text():
    """The two parts around a derived table, as a JDBC read sends them, mean the same as the text."""
    text = "WITH t AS (SELECT unnest([3, 1, 2]) AS n), u AS (SELECT n * 2 AS n FROM t) SELECT n FROM u WHERE n > 2 -- large ones"
    parts = query_options(text)
    con = duckdb.connect()
    wrapped = f"{parts['prepareQuery']} SELECT * FROM ({parts['query']}) wrapped"
    assert sorted(con.execute(wrapped).fetchall()) == sorted(con.execute(text).fetchall()) == [(4,), (6,)]


@pytest.mark.parametrize("text", ["", "DELETE FROM t", "SELECT 1; SELECT 2", "SELECT 1; DROP TABLE t", "DROP TABLE t; SELECT 1", "SELECT (1"])
def test_refused_texts(text):
    with pytest.raises(ValueError):
        query_options(text)
