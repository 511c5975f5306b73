"""A tiny hand-written billing database whose extract is known row by row.

All names, codes and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from labrecon.sources.schemas import BILLING_SCHEMAS
from labrecon.sources.tables import BillingTables


def d(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


ROWS = {
    "lab_companies": [(1, "LabA")],
    "financial_classes": [(1, "Commercial"), (2, "Medicare")],
    "payers": [(1, "P1", "Acme", "Acme Health", 1), (2, "P2", "Blue", None, 2), (3, "P3", "Blue", None, 9)],
    "client_accounts": [(1, "C1", "North"), (2, "C2", "Main"), (3, "C3", "Main"), (4, "C4", None)],
    "providers": [(1, "D1", "Ann", "B", "Cole", None, "MD"), (2, "D2", "Sam", " ", "Lee", "", None),
                  (3, "D3", "Sam", None, "Lee", None, None), (4, "D4", None, None, None, None, None)],
    "claims": [(1, 1, d("2022-01-05")), (2, 2, d("2022-01-06")), (3, None, d("2022-01-07")),
               (4, 3, d("2022-01-08")), (5, 99, d("2022-01-09"))],
    "lab_charges": [
        (1, "A", 1, 1, d("2022-01-01"), "80001", 1, 1), (2, "B", 1, 1, d("2022-01-01"), "80002", 2, 2),
        (3, "C", 1, 1, d("2022-01-01"), "80003", 3, 3), (4, "D", 1, 1, d("2022-01-01"), "80004", 1, 1),
        (5, "E", 1, 1, d("2022-01-01"), "80005", 1, 1), (6, "E", 1, 1, d("2022-01-01"), "80006", 4, 4),
        (7, "F1", None, 1, d("2022-01-01"), "80007", 1, 1), (8, "F", None, 11, d("2022-01-01"), "80008", 1, 1),
        (9, "G", 1, 1, d("2022-01-01"), "80009", 1, 1)],
    "postings": [
        (10, 1, 1, 1, Decimal(100), d("2022-01-01")), (11, 1, 1, 3, Decimal(-60), d("2022-01-20")),
        (12, 1, 1, 5, Decimal(0), d("2022-01-21")), (13, 1, 1, 5, Decimal(0), d("2022-01-22")),
        (20, 2, 2, 1, Decimal(50), d("2022-01-02")), (21, 2, 2, 3, Decimal(-50), d("2022-01-23")),
        (30, 3, 4, 1, Decimal(70), d("2022-01-03")), (31, 3, 4, 3, Decimal(-70), d("2022-01-24")),
        (32, 3, 4, 15, Decimal(0), d("2022-01-25")), (40, 4, 1, 1, Decimal(10), d("2022-01-04")),
        (41, 4, 3, 1, Decimal(10), d("2022-01-05")), (50, 5, 1, 1, Decimal(30), d("2022-01-06")),
        (51, 5, 1, 5, Decimal(0), d("2022-01-26")), (60, 6, 1, 1, Decimal(30), d("2022-01-07")),
        (61, 6, 1, 3, Decimal(-30), d("2022-01-27")), (70, 7, 1, 1, Decimal(5), d("2022-01-08")),
        (80, 8, 5, 1, Decimal(5), d("2022-01-09")), (90, 9, 1, 1, Decimal(20), d("2022-01-10")),
        (91, 9, 1, 3, Decimal(20), d("2022-01-28")), (95, 999, 1, 1, Decimal(1), d("2022-01-11"))],
    "remit_advices": [(12, 100, "CO97", 1), (13, 101, "PR 2", 1), (13, 101, "CO 45", 2), (13, 101, "CO 45", 3),
                      (13, 101, None, 4), (51, 102, "OA23", 1), (91, 103, "  ", 1)],
    "charge_dx": [(1, 2, "Z00"), (1, 1, "E11.9"), (2, 1, None), (2, 2, "I10"), (3, 1, "A01;B02"), (9, 1, ""),
                  (9, 2, "K21")],
}

# The extract of ROWS, by charge id, in output column order.
EXPECTED_EXTRACT = {
    1: (1, d("2022-01-05"), d("2022-01-22"), "80001", "E11.9", "Acme Health", 1, "Commercial", "North", 1,
        "Ann B Cole MD", 1, "CO45;CO45;PR2"),
    2: (2, d("2022-01-06"), d("2022-01-23"), "80002", "I10", "Blue (P2)", 2, "Medicare", "Main (C2)", 2,
        "Sam Lee (D2)", 2, "PWA"),
    3: (3, d("2022-01-08"), None, "80003", "A01", "Blue (P3)", 3, None, "Main (C3)", 3, "Sam Lee (D3)", 3, None),
    6: (6, d("2022-01-05"), d("2022-01-27"), "80006", None, "Acme Health", 1, "Commercial", None, 4, "", 4, "OA23"),
    8: (8, d("2022-01-09"), None, "80008", None, None, 99, None, "North", 1, "Ann B Cole MD", 1, None),
    9: (9, d("2022-01-05"), None, "80009", "", "Acme Health", 1, "Commercial", "North", 1, "Ann B Cole MD", 1,
        None),
    None: (None, d("2022-01-05"), None, None, None, "Acme Health", 1, "Commercial", None, None, None, None, None),
}


def build_tables(spark: SparkSession, rows: dict | None = None) -> BillingTables:
    data = dict(ROWS, **(rows or {}))
    return BillingTables(**{name: spark.createDataFrame(data[name], BILLING_SCHEMAS[name])
                            for name in BILLING_SCHEMAS})
