"""strongbox: select, size, archive, purge and restore entity-owned data with Spark.

``plans`` describes what to archive, ``operators`` holds the DataFrame
operations, ``sources`` reads and writes tables and archive formats,
``functions`` holds column expressions, ``streaming`` archives logs
continuously, and ``queries`` has ready-made jobs over a folder of tables.
"""
