"""End-to-end jobs.  Each reads a folder of Parquet tables (``<name>.parquet``)
and returns its result as a DataFrame; jobs that store output write it first
and return the stored table, so the result is computed once."""
