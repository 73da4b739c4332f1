"""User-written step queries with bound parameters.

A step can be SQL text instead of a table and key column. The text sees the
chapter's entity ids as a relation ``{ids}`` and gets the step name and the
date bounds as named parameters (``:step_name``, ``:start_date``,
``:end_date``), bound as values, never pasted into the text. The step's table
is addressed as ``IDENTIFIER(:step_name)``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from strongbox.operators.slicing import ENTITY_ID
from strongbox.sources.tables import TableSource


def run_sql_step(
    source: TableSource,
    sql_text: str,
    keys: DataFrame,
    step_name: str,
    start: date | datetime | None,
    end: date | datetime | None,
    tables: list[str] | None = None,
) -> DataFrame:
    """Runs ``sql_text`` with the ids, bounds and step name bound as parameters.

    ``tables`` (default: the step name) are made visible to the text as
    temporary views of the source's tables.
    """
    spark = source.spark
    for name in tables or [step_name]:
        source.table(name).createOrReplaceTempView(name)
    ids = keys.select(ENTITY_ID)
    return spark.sql(sql_text, args={"step_name": step_name, "start_date": start, "end_date": end}, ids=ids)
