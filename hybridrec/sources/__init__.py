"""Readers and writers: Parquet tables, CSV files, factor models, stored lists."""
