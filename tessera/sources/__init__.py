"""Readers and writers: named Parquet tables, line files, JSON Lines, JDBC and topics."""
