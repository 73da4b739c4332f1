"""Ready-made jobs: each is ``fn(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

``inspect`` sizes plans and tables, ``catalog`` reports on archive stores and
source audits, ``transfer`` exports and imports single tables and text
formats, and ``jobs`` archives, purges and restores. Reference SQL for DuckDB
over the same tables is in ``sql/``, one file per job.
"""
