"""Typed readers and writers: Parquet input tables and delimited-text exports."""
