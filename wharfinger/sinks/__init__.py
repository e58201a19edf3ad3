"""Output sinks: Parquet tables, ledgers and published views."""
