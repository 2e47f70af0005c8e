"""Readers and writers: workbooks, CSV, Parquet tables, relational databases and scratch storage."""
