"""Loading the billing tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.session import is_folder
from labrecon.sources.schemas import BILLING_SCHEMAS, OTHER_SCHEMAS


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``.

    Column names match case-insensitively; a missing column raises
    :class:`MissingColumnError`; extra columns are dropped; every column is
    cast to its declared type.
    """
    schema = (BILLING_SCHEMAS | OTHER_SCHEMAS)[table]
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks declared column(s) {missing}")
    return df.select([F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` (a file or a folder) with its declared schema."""
    path = os.path.join(folder, table)
    if not is_folder(spark, path):
        path += ".parquet"
    return conform(spark.read.parquet(path), table)


@dataclass(frozen=True)
class BillingTables:
    """The ten billing inputs as DataFrames conforming to the declared schemas."""

    postings: DataFrame
    lab_charges: DataFrame
    lab_companies: DataFrame
    claims: DataFrame
    remit_advices: DataFrame
    charge_dx: DataFrame
    payers: DataFrame
    financial_classes: DataFrame
    client_accounts: DataFrame
    providers: DataFrame

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "BillingTables":
        """Conform a ``{table name: DataFrame}`` mapping (for example JDBC reads)."""
        return cls(**{name: conform(frames[name], name) for name in BILLING_SCHEMAS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in BILLING_SCHEMAS}


def load_billing_tables(spark: SparkSession, folder: str) -> BillingTables:
    """Read all ten billing tables from a folder of Parquet snapshots."""
    return BillingTables(**{name: read_table(spark, folder, name) for name in BILLING_SCHEMAS})
