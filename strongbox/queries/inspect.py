"""Read-only reports over the retention plan and the sample order data.

Each function takes a session and the folder that holds the tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.functions import sizes as size_format
from strongbox.operators import entities, sizing, slicing
from strongbox.plans.plan import Chapter, Plan, Selection, Step
from strongbox.plans.retention import retention_plan
from strongbox.session import parquet_source
from strongbox.sources.tables import scan_source as scan_listed


def _retention(spark: SparkSession, data_dir: str):
    source = parquet_source(spark, data_dir)
    plan = retention_plan(source.table("plan_steps"))
    keys = entities.chapter_keys(source, list(plan.chapters))
    return source, plan, keys


def select_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retention chapter's distinct entity ids with their entity time."""
    _, _, keys = _retention(spark, data_dir)
    return entities.all_chapter_keys(keys)


def filter_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants created between 2020-01-01 and 2020-12-31 (midnight), inclusive."""
    tenants = parquet_source(spark, data_dir).table("tenants")
    return entities.filter_date_window(tenants, "created_at", "2020-01-01", "2020-12-31").select(
        "tenant_id", "created_at"
    )


def filter_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants matching plan=team, region=eu-west, plan=enterprise (the last plan wins)."""
    tenants = parquet_source(spark, data_dir).table("tenants")
    return entities.filter_attributes(tenants, ["plan=team", "region=eu-west", "plan=enterprise"]).select(
        "tenant_id", "plan", "region"
    )


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projects table of app.public, checked against the table directory."""
    source = parquet_source(spark, data_dir)
    return scan_listed(source, source.table("table_directory"), "app", "public", "projects")


def slice_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices of the closed tenants the retention plan selects."""
    source, _, keys = _retention(spark, data_dir)
    return slicing.slice_by_keys(source.table("invoices"), "tenant_id", keys["tenants"])


def slice_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of the selected tenants, each row tagged with its tenant."""
    source, _, keys = _retention(spark, data_dir)
    return slicing.slice_per_entity(source.table("activity_log"), "tenant_id", keys["tenants"])


def slice_through_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of the projects the selected tenants own, tagged with the owning tenant."""
    source, _, keys = _retention(spark, data_dir)
    links = slicing.owned_through(source.table("projects"), "project_id", "tenant_id", keys["tenants"])
    return slicing.slice_through(source.table("activity_log"), "project_id", links)


def slice_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and logical bytes of the invoices slice of the selected tenants."""
    source, _, keys = _retention(spark, data_dir)
    return sizing.slice_size(source.table("invoices"), "tenant_id", keys["tenants"])


def inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the retention plan would move, per chapter and step, hook or owned table."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.inspection_report(plan, source, keys)


def inspection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total and row count of the retention inspection report."""
    return sizing.inspection_totals(inspection_report(spark, data_dir))


def shared_slice_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the shared hook per chapter and selected entity."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.hook_sizes_per_entity(plan, source, keys)


def per_entity_slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every step per chapter and selected entity."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.entity_sizes(plan, source, keys)


def largest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest entities of each chapter and their share of its bytes."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.largest_entities(sizing.entity_sizes(plan, source, keys, steps=False))


def approx_entity_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the bytes spread over each chapter's entities."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.size_quantiles(sizing.entity_sizes(plan, source, keys, steps=False))


def discover_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tables each selected tenant owns, from the table registry."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.owned_table_names(plan, source, keys, plan.chapter("tenants"))


def entity_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned tables with their owner count, whether they exist, and their size if so."""
    source, plan, keys = _retention(spark, data_dir)
    owned = sizing.owned_table_names(plan, source, keys, plan.chapter("tenants"))
    directory = source.table("table_directory")
    return owned_table_report(source, owned, directory)


def owned_table_report(source, owned: DataFrame, directory: DataFrame) -> DataFrame:
    """``table_name, n_owners, exists, n_rows, bytes`` for owned table names.

    Only names that the directory lists are read, and each is read once.
    """
    per_name = owned.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("n_owners"))
    listed = directory.select("table_name").distinct().withColumn("exists", F.lit(True))
    flagged = per_name.join(listed, "table_name", "left").withColumn("exists", F.coalesce("exists", F.lit(False)))
    present = [r["table_name"] for r in flagged.where("exists").select("table_name").collect()]
    sizes = sizing.whole_table_sizes(source, sorted(present))
    return flagged.join(sizes, "table_name", "left").select("table_name", "n_owners", "exists", "n_rows", "bytes")


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of app.public with rows, logical bytes and formatted size."""
    source = parquet_source(spark, data_dir)
    return sizing.table_sizes(source, source.table("table_directory"), "app", "public")


def schema_total_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total logical size of app.public."""
    return sizing.schema_total_size(table_sizes(spark, data_dir))


def database_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-template namespace with its table count and logical size."""
    source = parquet_source(spark, data_dir)
    return sizing.database_sizes(source, source.table("table_directory"))


def total_database_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical size of all non-template namespaces, in bytes and gigabytes."""
    return sizing.total_database_size(database_sizes(spark, data_dir))


def pretty_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored file size of the archive store, human-readable."""
    files = parquet_source(spark, data_dir).table("archive_files")
    return files.select("size_bytes").distinct().withColumn("size", size_format.pretty_size("size_bytes"))


def bytes_to_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored file size of the archive store, in gigabytes."""
    files = parquet_source(spark, data_dir).table("archive_files")
    return files.select("size_bytes").distinct().withColumn("gb", size_format.bytes_to_gb("size_bytes"))


def orders_plan() -> Plan:
    """Orders of the first quarter of 1997, with their line items."""
    return Plan(
        book="orders-by-date",
        chapters=(
            Chapter(
                name="orders",
                namespace="sales",
                entity_table="orders",
                key_column="o_orderkey",
                steps=(Step("lineitem", "partial", 1, "lineitem", "l_orderkey"),),
                selection=Selection(time_column="o_orderdate", start="1997-01-01", end="1997-03-31"),
            ),
        ),
        hooks=(Step("orders", "hook", 1, "orders", None),),
    )


def orders_quarter_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much archiving the orders of 1997's first quarter would move.

    One row per step: the line items (partial) and the orders themselves,
    taken as a shared step keyed by the order key.
    """
    source = parquet_source(spark, data_dir)
    plan = orders_plan()
    keys = entities.chapter_keys(source, list(plan.chapters))
    report = sizing.inspection_report(plan, source, keys)
    return report.select(
        "table_name",
        F.when(F.col("type") == "partial", F.lit("partial")).otherwise(F.lit("shared")).alias("type"),
        "n_rows",
        "bytes",
        "size",
    )


def customers_segment_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the BUILDING segment with their orders, line items and events."""
    source = parquet_source(spark, data_dir)
    chapter = Chapter(
        name="customers",
        namespace="sales",
        entity_table="customer",
        key_column="c_custkey",
        selection=Selection(attributes=("c_mktsegment=BUILDING",)),
    )
    keys = entities.select_entity_keys(source, chapter)
    orders = slicing.slice_by_keys(source.table("orders"), "o_custkey", keys)
    order_keys = orders.select(F.col("o_orderkey").alias("entity_id")).distinct()
    lineitem = slicing.slice_by_keys(source.table("lineitem"), "l_orderkey", order_keys)
    events = slicing.slice_by_keys(source.table("events"), "user_id", keys)
    stats = sizing.sliced_sizes({"orders": orders, "lineitem": lineitem, "events": events})
    n_entities = keys.agg(F.count(F.lit(1)).cast("long")).scalar()
    return stats.select("table_name", n_entities.alias("n_entities"), "n_rows", "bytes")


def approx_slice_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows and bytes each chapter's hook slice would move."""
    source, plan, keys = _retention(spark, data_dir)
    return sizing.hook_totals(plan, source, keys)


# A user-written step: the step's table rows of the given ids within the date bounds.
INVOICES_IN_WINDOW_SQL = """
SELECT t.invoice_id, t.tenant_id, t.issued_on, t.amount
FROM IDENTIFIER(:step_name) AS t
WHERE t.tenant_id IN (SELECT entity_id FROM {ids})
  AND t.issued_on BETWEEN :start_date AND :end_date
"""


def sql_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoices step written as SQL, with ids, bounds and step name bound as parameters."""
    from datetime import date

    from strongbox.operators.sqlstep import run_sql_step

    source, _, keys = _retention(spark, data_dir)
    return run_sql_step(source, INVOICES_IN_WINDOW_SQL, keys["tenants"], "invoices", date(2022, 1, 1), date(2025, 12, 31))
