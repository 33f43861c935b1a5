"""Readers and writers: Parquet/JDBC tables, landed feed pages, raw drops, the portal export, result sinks."""
