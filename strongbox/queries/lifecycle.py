"""Jobs that follow data through its whole life: owned tables, selective returns, erasure and growth.

Like the jobs beside them, they never change source tables: purges, drops and
restores work on versioned working copies under a fresh folder.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.operators import archive as arch
from strongbox.operators import restore
from strongbox.operators.erase import erase_from_archive, erase_from_tables
from strongbox.operators.slicing import ENTITY_ID
from strongbox.plans.plan import HOOK, PARTIAL, TABLE, Chapter, Plan, Selection, Step
from strongbox.plans.retention import RETENTION_SELECTIONS, retention_plan
from strongbox.queries.jobs import BUCKETS, working_copies
from strongbox.session import fresh_dir, parquet_source
from strongbox.sources import fs
from strongbox.sources.store import StoreSource, VersionedTable

#: Tables from before tenants shared one schema; each belongs as a whole to the tenants that the registry lists.
LEGACY_TABLES = ("legacy_uploads", "legacy_answers", "legacy_webhooks", "legacy_prices")
LEGACY_STEP = Step("legacy_tables", TABLE, 3, "legacy_registry", "tenant_id")

ORDERS_OF_CUSTOMERS = """SELECT i.entity_id, o.o_orderkey AS child_key
FROM {orders} o JOIN {ids} i ON o.o_custkey = i.entity_id"""

CUSTOMER_PLAN = Plan("customers", (
    Chapter(
        "customers", "sales", "customer", "c_custkey",
        (
            Step("customer", PARTIAL, 1, "customer", "c_custkey"),
            Step("orders", PARTIAL, 2, "orders", "o_custkey"),
            Step("lineitem", PARTIAL, 3, "lineitem", "l_orderkey", owners=ORDERS_OF_CUSTOMERS),
        ),
        Selection(where="c_mktsegment = 'BUILDING'"),
    ),
))


def archive_customers_through_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of one segment leave with their orders and those orders' line items; indebted ones return."""
    source, root = parquet_source(spark, data_dir), fresh_dir(spark, "customers")
    tables = working_copies(spark, source, list(arch.plan_tables(CUSTOMER_PLAN)), f"{root}/tables")
    result, counts = arch.archive_and_purge(
        CUSTOMER_PLAN, tables, StoreSource(tables), f"{root}/archive", "customers", BUCKETS, fingerprint=True
    )
    customers = arch.read_slices(spark, result.info, "customer", tables["customer"].schema)
    indebted = customers.where(F.col("c_acctbal") < 0).select(ENTITY_ID).distinct()
    selected = restore.select_entities(spark, result.info, "customers", ids=indebted)
    report = restore.restore_selected(spark, result.info, "customers", tables, uuid.uuid4().hex[:8], selected)
    restored = {r["table_name"]: r["n"] for r in report.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    archived = {s["source_table"]: (s["n_rows"], s["bytes"]) for s in result.info.steps if s["step"]}
    rows = [(t, counts[t][0], *archived.get(t, (0, 0)), restored.get(t, 0), tables[t].read().count()) for t in tables]
    return spark.createDataFrame(
        rows, "table_name string, n_source long, n_archived long, bytes long, n_restored long, n_after long"
    )


def _purge_legacy_tables(spark: SparkSession, data_dir: str):
    source, root = parquet_source(spark, data_dir), fresh_dir(spark, "legacy")
    owned = working_copies(spark, source, list(LEGACY_TABLES), f"{root}/tables")
    plan = Plan("legacy", (Chapter("tenants", "app", "tenants", "tenant_id", (LEGACY_STEP,), RETENTION_SELECTIONS["tenants"]),))
    result, _ = arch.archive_and_purge(plan, {}, source, f"{root}/archive", "legacy", BUCKETS, owned=owned, fingerprint=True)
    return owned, result


def purge_owned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tables that selected tenants own are archived, verified and dropped; the others stay."""
    owned, result = _purge_legacy_tables(spark, data_dir)
    state = spark.createDataFrame([(t, "kept" if table.exists() else "dropped") for t, table in owned.items()], "table_name string, state string")
    owners = result.owned.select(ENTITY_ID, "table_name").distinct().groupBy("table_name").agg(F.count("*").alias("n_owners"))
    sizes = arch.archived_table_sizes(spark, result.info)
    dropped = F.col("state") == "dropped"
    return state.join(owners, "table_name", "full").join(sizes, "table_name", "left").select(
        "table_name",
        F.coalesce("n_owners", F.lit(0)).cast("long").alias("n_owners"),
        F.coalesce("state", F.lit("missing")).alias("status"),
        F.when(dropped, F.col("n_rows")).alias("n_rows"),
        F.when(dropped, F.col("bytes")).alias("bytes"),
    )


def restore_owned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped tables come back from the archive; their columns, with rows and NULLs, as read back."""
    owned, result = _purge_legacy_tables(spark, data_dir)
    dropped = {t: table for t, table in owned.items() if not table.exists()}
    restore.recreate_tables(spark, result.info, dropped)
    out = spark.createDataFrame([], "table_name string, position int, column_name string, column_type string, n_rows long, n_nulls long")
    for name, table in dropped.items():
        rows = table.read()
        figures = rows.agg(F.count("*").alias("n_rows"), *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}") for i, c in enumerate(rows.columns)))
        columns = F.array(*(
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                     F.col("n_rows"), F.col(f"nulls_{i}").alias("n_nulls"))
            for i, f in enumerate(rows.schema.fields)
        ))
        out = out.unionByName(figures.select(F.lit(name).alias("table_name"), F.inline(columns)))
    return out


def restore_tenants_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants that closed in 2024 return with their rows in every table and the whole tables they own."""
    source, root = parquet_source(spark, data_dir), fresh_dir(spark, "tenants")
    plan = retention_plan(source.table("plan_steps"))
    chapter = plan.chapter("tenants")
    plan = replace(plan, chapters=(replace(chapter, steps=(*chapter.partial_steps(), LEGACY_STEP)),))
    tables = working_copies(spark, source, sorted(arch.plan_tables(plan)), f"{root}/tables")
    owned = working_copies(spark, source, list(LEGACY_TABLES), f"{root}/owned")
    result, _ = arch.archive_and_purge(
        plan, tables, StoreSource(tables, source), f"{root}/archive", "tenants", BUCKETS, owned=owned, fingerprint=True
    )
    selected = restore.select_entities(spark, result.info, "tenants", start="2024-01-01 00:00:00", end="2024-12-31 23:59:59.999999")
    report = restore.restore_selected(spark, result.info, "tenants", tables, uuid.uuid4().hex[:8], selected, owned)
    kind = F.when(F.col("kind") == HOOK, "hook/partial").otherwise(F.col("kind"))
    return report.select(ENTITY_ID, kind.alias("kind"), "table_name", "n_rows")


#: Run arguments as given on a command line: a later value of a key replaces an earlier one.
RUN_ARGUMENTS = ("reason=closed", "plan=team", "plan=enterprise")


def per_entity_restore_by_attributes_and_ids_on_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects labelled 'legacy' return from an enterprise run, with whether their parent project is there."""
    source, root = parquet_source(spark, data_dir), fresh_dir(spark, "projects")
    plan = retention_plan(source.table("plan_steps"))
    tables = working_copies(spark, source, sorted(arch.plan_tables(plan)), f"{root}/tables")
    result, _ = arch.archive_and_purge(
        plan, tables, StoreSource(tables, source), f"{root}/archive", "projects", BUCKETS, RUN_ARGUMENTS, fingerprint=True
    )
    labelled = source.table("projects").where(F.array_contains("labels", "legacy")).select(F.col("project_id").cast("string"))
    unknown = spark.createDataFrame([("007",), ("no-such-id",)], "id string")
    selected = restore.select_entities(
        spark, result.info, "projects", ids=labelled.unionAll(unknown).distinct(), attributes=["plan=enterprise"]
    )
    report = restore.restore_selected(spark, result.info, "projects", tables, uuid.uuid4().hex[:8], selected)
    logged = report.where(F.col("table_name") == "activity_log").select(F.col(ENTITY_ID).alias("__log"), "n_rows")
    now = tables["projects"].read()
    present = now.select(F.col("project_id").alias("__parent")).distinct()
    text_id = F.col("project_id").cast("string")
    back = now.join(selected.select(F.col("id").alias("__id")), text_id == F.col("__id"), "left_semi").select("project_id", "parent_id")
    return (
        back.join(present, F.col("parent_id") == F.col("__parent"), "left")
        .join(logged, text_id == F.col("__log"), "left")
        .select(
            "project_id", "parent_id",
            F.when(F.col("parent_id").isNotNull(), F.col("__parent").isNotNull()).alias("parent_present"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_log_rows"),
        )
    )


def archive_growth_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive run per year: logical bytes of each chapter, their change, and the bytes stored."""
    source, root = parquet_source(spark, data_dir), fresh_dir(spark, "growth")
    plan = retention_plan(source.table("plan_steps"))
    rows, before = [], {}
    for year in range(2022, 2026):
        window = {"start": f"{year}-01-01 00:00:00", "end": f"{year}-12-31 23:59:59.999999"}
        yearly = plan.with_selections({c.name: replace(c.selection, **window) for c in plan.chapters})
        info = arch.archive(yearly, source, root, str(year), arch.BATCH).info
        for chapter in plan.chapters:
            steps = [s for s in info.steps if s["chapter"] == chapter.name]
            n_rows, size = (sum(s[c] or 0 for s in steps) for c in ("n_rows", "bytes"))
            folders = {f"{info.slice_path(s['source_table'])}/chapter={chapter.name}" for s in steps if s["step"]}
            stored = sum(sum(fs.files_below(spark, f).values()) for f in folders)
            growth = size - before[chapter.name] if before.get(chapter.name) is not None else None
            rows.append((str(year), chapter.name, steps[0]["n_entities"], n_rows, size, growth, stored))
            before[chapter.name] = size
    return spark.createDataFrame(
        rows, "run_name string, chapter string, n_entities long, n_rows long, logical_bytes long, growth long, stored_bytes long"
    )


def erase_tenants_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of one region's tenants leaves the live tables and the archive; counts per place and table."""
    source, root = parquet_source(spark, data_dir), fresh_dir(spark, "erasure")
    plan = retention_plan(source.table("plan_steps"))
    live = working_copies(spark, source, ["tenants", "projects", "invoices", "activity_log", "table_registry"], f"{root}/tables")
    info = arch.archive(plan, StoreSource(live, source), f"{root}/archive", "retention", arch.PER_ENTITY, BUCKETS).info
    return erase_tenants(spark, live, info, "region = 'eu-west'", root)


def erase_tenants(spark: SparkSession, live: dict[str, VersionedTable], info: arch.RunInfo, where: str, root: str) -> DataFrame:
    """Erases the tenants that ``where`` selects from ``live`` tables and a run; the list of ids, kept under ``root``, goes last."""
    notes = fs.claim(spark, f"{root}/erased-{uuid.uuid4().hex[:12]}")
    tenants = live["tenants"].read().where(where).select(F.col("tenant_id").alias(ENTITY_ID)).distinct()
    erased = arch.materialize_keys(spark, tenants, f"{notes}/tenants")
    projects = live["projects"].read().join(erased, F.col("tenant_id") == F.col(ENTITY_ID), "left_semi")
    entries = erased.select(F.lit("tenants").alias("chapter"), F.col(ENTITY_ID).cast("string").alias("id")).unionAll(
        projects.select(F.lit("projects"), F.col("project_id").cast("string")).distinct()
    )
    entries = arch.materialize_keys(spark, entries, f"{notes}/entries")

    def counts(run: arch.RunInfo) -> dict[tuple[str, str], int]:
        found = {(s["chapter"], "catalog"): 0 for s in run.steps}
        for s in run.steps:
            if s["step"]:
                found[s["chapter"], s["source_table"]] = found.get((s["chapter"], s["source_table"]), 0) + s["n_rows"]
        return found | {(r["chapter"], "catalog"): r["count"] for r in arch.read_catalog(spark, run).groupBy("chapter").count().collect()}

    before = counts(info)
    rewritten, _ = erase_from_archive(spark, info, "tenant_id", erased, entries)
    after = counts(rewritten)
    rows = [(place, table, n, n - after[place, table], after[place, table]) for (place, table), n in before.items()]
    rows += [("live", table, b, b - a, a) for table, (b, a) in erase_from_tables(live, "tenant_id", erased).items()]
    fs.remove_own(spark, notes)
    return spark.createDataFrame(rows, "place string, table_name string, n_before long, n_erased long, n_after long")
