"""Display names and labels of payers, clients and providers.

Names are counted over the whole dimension, whether or not a charge uses
them, and a shared name gets the entity's code appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrecon.functions.names import payer_name, person_name
from labrecon.operators.labels import label_rows, name_counts as count_names

DIMENSIONS = ("payer", "client", "provider")


def payer_names(payers: DataFrame) -> DataFrame:
    """``payer_id, code, name, financialclassid`` with the long name preferred over the short one."""
    return payers.select(F.col("id").alias("payer_id"), "code",
                         payer_name(F.col("longname"), F.col("name")).alias("name"), "financialclassid")


def provider_names(providers: DataFrame) -> DataFrame:
    """``provider_id, code, name`` with the full name built from the non-blank parts."""
    return providers.select(F.col("id").alias("provider_id"), "code",
                            person_name(*[F.col(c) for c in ("firstname", "mi", "lastname", "suffix", "degree")])
                            .alias("name"))


def _named(payers: DataFrame, client_accounts: DataFrame, providers: DataFrame) -> dict[str, DataFrame]:
    return {
        "payer": payer_names(payers).select(F.col("payer_id").alias("id"), "code", "name"),
        "client": client_accounts.select("id", "code", "name"),
        "provider": provider_names(providers).select(F.col("provider_id").alias("id"), "code", "name"),
    }


def distinct_names(payers: DataFrame, client_accounts: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct ``(dimension, id, name)`` of the three dimensions, NULL names kept."""
    parts = [df.select(F.lit(dim).alias("dimension"), "id", "name").distinct()
             for dim, df in _named(payers, client_accounts, providers).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def name_counts(payers: DataFrame, client_accounts: DataFrame, providers: DataFrame) -> DataFrame:
    """Per dimension and folded non-NULL name, the number of distinct ids carrying it."""
    parts = [count_names(df).select(F.lit(dim).alias("dimension"), "name", "entities")
             for dim, df in _named(payers, client_accounts, providers).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def payer_labels(payers: DataFrame, financial_classes: DataFrame) -> DataFrame:
    """``payer_id, payer, payer_group`` for every payer."""
    named = payer_names(payers).withColumnRenamed("payer_id", "id")
    labelled = label_rows(named, label_col="payer")
    groups = financial_classes.select(F.col("id").alias("fc_id"), F.col("description").alias("payer_group"))
    return labelled.join(groups, labelled["financialclassid"] == groups["fc_id"], "left").select(
        F.col("id").alias("payer_id"), "payer", "payer_group")


def client_labels(client_accounts: DataFrame) -> DataFrame:
    """``client_id, client`` for every client account."""
    return label_rows(client_accounts.select("id", "code", "name"), label_col="client").select(
        F.col("id").alias("client_id"), "client")


def provider_labels(providers: DataFrame) -> DataFrame:
    """``provider_id, provider`` for every provider; a provider without name parts is labelled ''."""
    named = provider_names(providers).withColumnRenamed("provider_id", "id")
    return label_rows(named, label_col="provider").select(F.col("id").alias("provider_id"), "provider")


def attach_labels(latest: DataFrame, payer_lbl: DataFrame, client_lbl: DataFrame,
                  provider_lbl: DataFrame) -> DataFrame:
    """Look up payer, payer group, client and provider labels; an unknown or NULL id gives NULL."""
    p = payer_lbl.withColumnRenamed("payer_id", "l_payer")
    c = client_lbl.withColumnRenamed("client_id", "l_client")
    v = provider_lbl.withColumnRenamed("provider_id", "l_provider")
    out = latest.join(p, latest["payer_id"] == p["l_payer"], "left").drop("l_payer")
    out = out.join(c, out["client_id"] == c["l_client"], "left").drop("l_client")
    return out.join(v, out["provider_id"] == v["l_provider"], "left").drop("l_provider")
