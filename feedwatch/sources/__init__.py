"""Data sources and sinks: Parquet, CSV exports, databases, stored tables and queues."""
