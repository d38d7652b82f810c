"""Sinks: the JDBC target table, date-partitioned Parquet and JSON Lines landing."""
