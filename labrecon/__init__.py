"""labrecon: laboratory billing extracts and ledger analytics on Apache Spark.

The package turns ten relational billing tables (ledger postings, charges,
claims, remittance advices, diagnoses and the payer, client, provider and lab
dimensions) into one row per billed lab test, plus the reports, quality
checks, streams and masking that a billing data team runs around it.

Layout:

* ``functions``  -- Column expressions (charge keys, names, codes, pseudonyms).
* ``operators``  -- generic DataFrame operators (top-1 per key, ordered lists,
  unique labels, null-aware joins, connected components).
* ``sources``    -- declared schemas, Parquet/JDBC readers, CSV export, stored SQL.
* ``plans``      -- the billing compositions and reports built from the above.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``jobs``       -- one ``(spark, folder)`` entry point per named job.
"""

__version__ = "0.1.0"
