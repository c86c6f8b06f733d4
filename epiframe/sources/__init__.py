"""Readers and writers: Parquet tables, CSV exports, JDBC and SQL scans."""
