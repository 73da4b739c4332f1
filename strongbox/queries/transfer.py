"""Single-table exports and imports, and plain-text formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.operators import graph
from strongbox.session import fresh_dir, parquet_source
from strongbox.sources import exports, sqldump
from strongbox.sources.store import VersionedTable


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports invoices with its schema to a fresh location and reads it back."""
    target = fresh_dir(spark, "export")
    exports.export_table(parquet_source(spark, data_dir).table("invoices"), target)
    return exports.read_export(spark, target)


def import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports invoices, then recreates it as a new table ``invoices_restored`` from the export."""
    work = fresh_dir(spark, "import")
    exports.export_table(parquet_source(spark, data_dir).table("invoices"), f"{work}/export")
    table = exports.import_table(spark, f"{work}/export", f"{work}/tables/invoices_restored")
    return table.read()


def export_query_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants exported to CSV with a header and read back by it, every column as text."""
    tenants = parquet_source(spark, data_dir).table("tenants")
    query = tenants.select("tenant_id", "slug", "display_name", "plan", "created_at")
    path = fresh_dir(spark, "csv")
    exports.export_csv(query, path)
    return exports.read_csv(spark, path)


def export_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects as one INSERT statement per row."""
    projects = parquet_source(spark, data_dir).table("projects")
    return exports.insert_statements(projects, "projects", ["project_id", "tenant_id", "parent_id", "name", "archived"])


def reload_insert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants exported as INSERT statements and loaded from those files into a new table."""
    tenants = parquet_source(spark, data_dir).table("tenants")
    work = fresh_dir(spark, "reload")
    exports.insert_statements(tenants, "tenants", full_times=True).write.option("lineSep", "\n").text(f"{work}/dump")
    table = VersionedTable(spark, f"{work}/tenants")
    table.create(spark.createDataFrame([], tenants.schema))
    table.append(sqldump.load_inserts(spark, f"{work}/dump", table.schema))
    return table.read()


def import_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows parsed from the plain SQL dump files."""
    lines = parquet_source(spark, data_dir).table("dump_lines")
    parsed = sqldump.parse_inserts(sqldump.statements(lines))
    v = F.col("values")
    return parsed.select(
        "dump_name",
        "line_no",
        "table_name",
        F.try_element_at(v, F.lit("member_id")).cast("bigint").alias("member_id"),
        F.try_element_at(v, F.lit("project_id")).cast("bigint").alias("project_id"),
        F.try_element_at(v, F.lit("user_ref")).alias("user_ref"),
        F.try_element_at(v, F.lit("role")).alias("role"),
        F.try_to_timestamp(F.try_element_at(v, F.lit("joined_at")), F.lit("yyyy-MM-dd HH:mm:ss"))
        .cast("timestamp_ntz")
        .alias("joined_at"),
        F.try_element_at(v, F.lit("note")).alias("note"),
    )


def restore_parents_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported projects loaded so that none comes before its parent; those that never fit go to a table of their own."""
    work = fresh_dir(spark, "parents-first")
    exports.export_table(parquet_source(spark, data_dir).table("projects"), f"{work}/export")
    projects = exports.read_export(spark, f"{work}/export")
    order = graph.parents_first(projects, "project_id", "parent_id").checkpoint()
    placed = projects.join(order.select("project_id", "batch"), "project_id").select(*projects.columns, "batch")
    target, blocked = (VersionedTable(spark, f"{work}/{name}") for name in ("projects", "blocked_projects"))
    target.create(spark.createDataFrame([], projects.schema))
    for batch in range(1, (order.agg(F.max("batch")).first()[0] or 0) + 1):
        target.append(placed.where(F.col("batch") == batch).drop("batch"), label=f"batch:{batch}")
    blocked.create(placed.where(F.col("batch").isNull()).drop("batch"))
    return order


TASKS = (
    "task_id bigint, project_id bigint, title string, notes string, done boolean, "
    "estimate decimal(8,2), due_on date, updated_at timestamp_ntz"
)
WATCHERS = "task_id bigint, user_ref string"


def load_copy_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks and their watchers loaded from plain dumps into a table each, COPY data and INSERT statements alike; returns the tasks."""
    lines = parquet_source(spark, data_dir).table("copy_dump_lines")
    schemas = {f"public.{name}": spark.createDataFrame([], columns).schema for name, columns in (("tasks", TASKS), ("task_watchers", WATCHERS))}
    work = fresh_dir(spark, "dump-load")
    tables = {}
    for name, rows in sqldump.load_tables(lines, schemas).items():
        tables[name] = VersionedTable(spark, f"{work}/{name}")
        tables[name].create(rows)
    return tables["public.tasks"].read()
