"""Readers and writers: declared schemas, Parquet and JDBC sources, CSV export, stored SQL."""
