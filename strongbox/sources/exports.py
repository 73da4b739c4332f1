"""Single-table export and import, and text exports (CSV, INSERT statements)."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.sources import fs
from strongbox.sources.store import SCHEMA_FILE, TableExists, VersionedTable

DATA_DIR = "data"


class ExportExists(FileExistsError):
    pass


def export_table(df: DataFrame, target: str) -> None:
    """Writes every row of ``df`` under ``target/data`` and its schema beside it.

    The schema file is written after the data, so an export without one is
    unfinished. A target that already holds an export is refused.
    """
    spark = df.sparkSession
    target = target.rstrip("/")
    if fs.exists(spark, f"{target}/{SCHEMA_FILE}"):
        raise ExportExists(f"{target} already holds an export")
    df.write.mode("errorifexists").parquet(f"{target}/{DATA_DIR}")
    fs.write_text(spark, f"{target}/{SCHEMA_FILE}", df.schema.json())


def export_schema(spark: SparkSession, target: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(fs.read_text(spark, f"{target.rstrip('/')}/{SCHEMA_FILE}")))


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """An export read with its stored schema, never an inferred one."""
    target = target.rstrip("/")
    return spark.read.schema(export_schema(spark, target)).parquet(f"{target}/{DATA_DIR}")


def import_table(spark: SparkSession, export: str, table_root: str) -> VersionedTable:
    """Creates a table at ``table_root`` from an export, with the export's schema.

    An existing target is refused and left unchanged; when its schema differs
    the error says so.
    """
    schema = export_schema(spark, export)
    target = VersionedTable(spark, table_root)
    if target.exists():
        if target.schema != schema:
            raise TableExists(f"{table_root} exists with a different schema")
        raise TableExists(f"{table_root} already exists")
    target.create(read_export(spark, export))
    return target


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quoteAll": "true",
    "nullValue": "\u0000",
}

CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "inferSchema": "false"}


def export_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV with a header line.

    Every field is quoted, with quotes doubled, so edge spaces, commas and line
    breaks survive. NULL is written as the NUL character, which database texts
    cannot hold, and so stays apart from empty text.
    """
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV export back by its header, every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def sql_literal(c: Column, dtype: T.DataType, full_times: bool = False) -> Column:
    """A value as it appears in an INSERT statement; NULL is the word NULL.

    Other values are quoted text: quotes doubled, backslashes doubled,
    newlines and carriage returns written as backslash escapes. With
    ``full_times`` times always have six digits after the seconds.
    """
    text = c.cast("string")
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    if isinstance(dtype, T.TimestampNTZType) and full_times:
        text = F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("'"), F.lit("''"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def insert_statements(df: DataFrame, table: str, columns: list[str] | None = None, full_times: bool = False) -> DataFrame:
    """One ``INSERT INTO table (cols) VALUES (...);`` line per row of ``df``."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    values = F.concat_ws(", ", *[sql_literal(F.col(c), types[c], full_times) for c in columns])
    head = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ("
    return df.select(F.concat(F.lit(head), values, F.lit(");")).alias("statement"))
