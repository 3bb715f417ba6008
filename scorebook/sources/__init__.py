"""Data sources and sinks: Parquet tables, landed JSON, the warehouse and JDBC."""
