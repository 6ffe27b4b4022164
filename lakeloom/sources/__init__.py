"""Readers: Parquet tables, files in a store, delimited text and JDBC."""
