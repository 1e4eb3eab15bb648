"""Data I/O: feed layouts, Parquet and CSV inputs, stored tables and reports."""
