"""Reading the billing database over JDBC and staging it as a Parquet snapshot.

Large tables are read in parallel partitions by id range. The database draws a
sample of ids, and the ranges are cut so that each holds equally many of them: ids
with gaps, or a charge with a tenth of the rows, don't leave most of the table to a
few connections. Credentials travel only in the connection properties, never in the
URL, a log line or the output. Later jobs read the snapshot, so every use of a table
sees the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrecon.sources.outputs import write_table
from labrecon.sources.schemas import BILLING_SCHEMAS
from labrecon.sources.tables import conform

SQLSERVER_DRIVER = "com.microsoft.sqlserver.jdbc.SQLServerDriver"

# Source table of each billing table in the SQL Server database.
SQLSERVER_TABLES = {
    "postings": "dbo.tbltransaction_detail",
    "lab_charges": "dbo.tbltransaction",
    "lab_companies": "dbo.tbllabcompany",
    "claims": "dbo.tblclaims",
    "remit_advices": "dbo.tblclaim_remittance_transaction_advice",
    "charge_dx": "dbo.tbltransaction_dx",
    "payers": "dbo.tblpayer",
    "financial_classes": "dbo.tblfinancialclass",
    "client_accounts": "dbo.tblclient",
    "providers": "dbo.tblprovider",
}

# Tables partitioned by id range when read; the others are small dimensions.
RANGE_PARTITIONED = {"postings": "id", "lab_charges": "id", "claims": "id",
                     "remit_advices": "transactiondetailid", "charge_dx": "transactionid"}


def sqlserver_url(host: str, port: int, database: str) -> str:
    """JDBC URL of a SQL Server database over an encrypted link (no credentials in it)."""
    return f"jdbc:sqlserver://{host}:{port};databaseName={database};encrypt=true"


def connection_properties(user: str, password: str, driver: str = SQLSERVER_DRIVER) -> dict[str, str]:
    return {"user": user, "password": password, "driver": driver}


def range_predicates(column: str, sample: Sequence[int], num_partitions: int) -> list[str]:
    """SQL conditions that split a table into ranges of ``column`` with about equally many of the ``sample`` ids each.

    Every row meets exactly one condition, also ids outside the sample and NULL. An id that fills a
    range alone gives fewer ranges, since equal ids can't be parted.
    """
    ids = sorted(sample)
    cuts = sorted({ids[len(ids) * i // num_partitions] for i in range(1, num_partitions)} - {ids[0]}) if ids else []
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                partition_column: str | None = None, num_partitions: int = 64,
                fetch_size: int = 10_000, sample_clause: str = "TABLESAMPLE (100000 ROWS)") -> DataFrame:
    """Read one table; with ``partition_column`` the read is split into id ranges read in parallel.

    ``sample_clause`` follows the table's name in the query for the sample of ids; its size is what the job's own
    process holds. A table so small that the sample is empty is read through one connection.
    """
    props = dict(properties, fetchsize=str(fetch_size), preferTimestampNTZ="true")
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    sampled = f"(SELECT {partition_column} AS id FROM {table} {sample_clause} WHERE {partition_column} IS NOT NULL) s"
    ids = [int(r.id) for r in spark.read.jdbc(url, sampled, properties=props).toLocalIterator()]
    return spark.read.jdbc(url, table, predicates=range_predicates(partition_column, ids, num_partitions), properties=props)


def sqlserver_reader(spark: SparkSession, host: str, port: int, database: str, user: str, password: str,
                     num_partitions: int = 64) -> Callable[[str], DataFrame]:
    """A ``table name -> DataFrame`` reader over the billing database."""
    url = sqlserver_url(host, port, database)
    props = connection_properties(user, password)

    def read(name: str) -> DataFrame:
        return jdbc_source(spark, url, SQLSERVER_TABLES[name], props, RANGE_PARTITIONED.get(name), num_partitions)

    return read


def stage_sources(spark: SparkSession, read: Callable[[str], DataFrame], target_dir: str) -> DataFrame:
    """Read each billing table once, check its columns, write it to ``target_dir/<table>``.

    Each table's earlier snapshot is replaced, other files stay. Returns one row per
    table with the number of rows written, counted from the snapshot itself.
    """
    counts = []
    for name in BILLING_SCHEMAS:
        written = write_table(conform(read(name), name), os.path.join(target_dir, name))
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
