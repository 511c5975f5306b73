"""Declared schemas of the ten billing source tables.

Every reader selects exactly these columns with these types: a missing
column is an error, extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BILLING_SCHEMAS: dict[str, StructType] = {
    "postings": _schema(("id", LongType()), ("transactionid", LongType()), ("claimid", LongType()),
                        ("type", IntegerType()), ("amount", MONEY), ("postdate", TimestampNTZType())),
    "lab_charges": _schema(("id", LongType()), ("labtestidentifier", StringType()),
                           ("performinglabid", LongType()), ("procedureid", LongType()),
                           ("servicedate", TimestampNTZType()), ("cpt", StringType()),
                           ("clientid", LongType()), ("providerid", LongType())),
    "lab_companies": _schema(("id", LongType()), ("longname", StringType())),
    "claims": _schema(("id", LongType()), ("payerid", LongType()), ("submitteddate", TimestampNTZType())),
    "remit_advices": _schema(("transactiondetailid", LongType()), ("claimtransactionremittanceid", LongType()),
                             ("code", StringType()), ("sequence", IntegerType())),
    "charge_dx": _schema(("transactionid", LongType()), ("sequence", IntegerType()), ("dxcode", StringType())),
    "payers": _schema(("id", LongType()), ("code", StringType()), ("name", StringType()),
                      ("longname", StringType()), ("financialclassid", LongType())),
    "financial_classes": _schema(("id", LongType()), ("description", StringType())),
    "client_accounts": _schema(("id", LongType()), ("code", StringType()), ("name", StringType())),
    "providers": _schema(("id", LongType()), ("code", StringType()), ("firstname", StringType()),
                         ("mi", StringType()), ("lastname", StringType()), ("suffix", StringType()),
                         ("degree", StringType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(BILLING_SCHEMAS)

# Tables that single jobs read beside the ten.
OTHER_SCHEMAS: dict[str, StructType] = {
    "eligibility_checks": _schema(("id", LongType()), ("transactionid", LongType()), ("checkdate", TimestampNTZType()),
                                  ("coverage", StringType()), ("authorization", StringType())),
}

# The output columns of the billing extract, in order.
EXTRACT_SCHEMA = _schema(
    ("charge_id", LongType()), ("submitted_date", TimestampNTZType()),
    ("remittance_date", TimestampNTZType()), ("cpt_code", StringType()),
    ("diagnosis_code", StringType()), ("payer", StringType()), ("payer_id", LongType()),
    ("payer_group", StringType()), ("client", StringType()), ("client_id", LongType()),
    ("provider", StringType()), ("provider_id", LongType()), ("advice_list", StringType()))

EXTRACT_COLUMNS: tuple[str, ...] = tuple(EXTRACT_SCHEMA.fieldNames())
