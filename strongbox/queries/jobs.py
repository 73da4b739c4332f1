"""Archive, purge and restore jobs over the retention plan.

Every job writes under a fresh folder of the session's shared root and
returns what it wrote, read back from storage, so the figures describe the
archive itself rather than the plan that produced it. Source tables are never
modified: purges and restores work on versioned working copies.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.functions.sizes import row_bytes
from strongbox.operators import archive as arch
from strongbox.operators import entities, restore
from strongbox.operators.sizing import hooks_only
from strongbox.operators.audit import multiset_counts
from strongbox.operators import slicing
from strongbox.operators.slicing import ENTITY_ID
from strongbox.plans.plan import TABLE, Plan
from strongbox.plans.retention import retention_plan
from strongbox.session import fresh_dir, parquet_source
from strongbox.sources.store import StoreSource, VersionedTable
from strongbox.sources.tables import TableSource

# Buckets of the per-entity layout. Each bucket is one folder per step; a
# cluster archiving millions of entities would use a few thousand.
BUCKETS = 16


def _setup(spark: SparkSession, data_dir: str, purpose: str):
    source = parquet_source(spark, data_dir)
    plan = retention_plan(source.table("plan_steps"))
    return source, plan, fresh_dir(spark, purpose)


def working_copies(spark: SparkSession, source: TableSource, names: list[str], root: str) -> dict[str, VersionedTable]:
    """Versioned copies of the named source tables under ``root``."""
    out = {}
    for name in names:
        t = VersionedTable(spark, f"{root}/{name}")
        t.create(source.table(name))
        out[name] = t
    return out


def _step_rows(info: arch.RunInfo, spark: SparkSession) -> DataFrame:
    return arch.read_manifest(spark, info.root, info.run).where(
        F.col("step").isNotNull() & (F.col("kind") != TABLE)
    )


def archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch archive of the retention plan: per chapter and step, rows and bytes written."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(plan, source, root, "retention-batch", arch.BATCH)
    return _step_rows(result.info, spark).select(
        "chapter", "step", F.col("source_table").alias("table_name"), "n_rows", "bytes"
    )


def archive_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity archive of the retention plan: rows and bytes per chapter, entity and step."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(plan, source, root, "retention-per-entity", arch.PER_ENTITY, BUCKETS)
    return per_entity_sizes(spark, result.info)


def per_entity_sizes(spark: SparkSession, info: arch.RunInfo) -> DataFrame:
    tables = sorted({s["source_table"] for s in info.steps if s.get("step") and s.get("kind") != TABLE})
    return arch.written_step_sizes(spark, info, tables, per_entity=True).select(
        "chapter", ENTITY_ID, "step", "n_rows", "bytes"
    )


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog of a per-entity run with the run's key=value arguments."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(
        plan, source, root, "retention-2026-07-01", arch.PER_ENTITY, BUCKETS,
        arguments=("reason=closed", "plan=team", "plan=enterprise"),
    )
    return arch.read_catalog(spark, result.info).select("id", "prefix", "created_at", "chapter", "attributes")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of a per-entity run: window, rows and schema width per chapter and step."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(plan, source, root, "retention-manifest", arch.PER_ENTITY, BUCKETS)
    return _step_rows(result.info, spark).select(
        "chapter",
        "step",
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        "n_rows",
        "n_columns",
    )


def archive_shared_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared hooks archived in every chapter, tagged with the owning entity."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(hooks_only(plan), source, root, "retention-hooks", arch.PER_ENTITY, BUCKETS)
    info = result.info
    out = spark.createDataFrame([], "chapter string, hook string, n_rows bigint, n_entities bigint, bytes bigint")
    for hook in plan.active_hooks():
        schema = source.table(hook.source_table).schema
        stored = arch.read_slices(spark, info, hook.source_table, schema).where(F.col("step") == hook.name)
        sizes = stored.groupBy("chapter").agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct(ENTITY_ID).alias("n_entities"), F.sum(row_bytes(schema)).alias("bytes")
        )
        chapters = spark.createDataFrame([(c.name, hook.name) for c in plan.chapters], "chapter string, hook string")
        figures = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_entities", "bytes"))
        out = out.unionByName(chapters.join(sizes, "chapter", "left").select("chapter", "hook", *figures))
    return out


def tables_only(plan: Plan, chapter: str) -> Plan:
    c = plan.chapter(chapter)
    return replace(plan, chapters=(replace(c, steps=tuple(c.table_steps())),), hooks=())


def owned_table_status(spark: SparkSession, result: arch.ArchiveResult) -> DataFrame:
    """``table_name, n_owners, status, n_rows`` for every owned name of a run."""
    archived = sorted({(s["source_table"], s["n_rows"]) for s in result.info.steps if s.get("kind") == TABLE})
    done = spark.createDataFrame(archived, "table_name string, n_rows long")
    owners = (
        result.owned.select(ENTITY_ID, "table_name").distinct()
        .groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("n_owners"))
    )
    return owners.join(done, "table_name", "left").select(
        "table_name",
        "n_owners",
        F.when(F.col("n_rows").isNotNull(), F.lit("archived")).otherwise(F.lit("missing")).alias("status"),
        "n_rows",
    )


def archive_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tables the selected tenants own, copied once each; unknown names reported missing."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(
        tables_only(plan, "tenants"), source, root, "retention-tables", arch.PER_ENTITY, BUCKETS,
        existing=source.table("table_directory"),
    )
    return owned_table_status(spark, result)


def verify_archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch archive compared with its source slices, per chapter and step."""
    source, plan, root = _setup(spark, data_dir, "archive")
    result = arch.archive(plan, source, root, "retention-verify", arch.BATCH)
    return arch.verify_run(spark, result.info, plan, source, result.keys, arch.plan_tables(plan))


def _archive_and_purge(spark: SparkSession, data_dir: str, run: str):
    source, plan, root = _setup(spark, data_dir, "purge")
    names = sorted(arch.plan_tables(plan))
    tables = working_copies(spark, source, names, f"{root}/tables")
    working = StoreSource(tables, source)
    result, counts = arch.archive_and_purge(
        plan, tables, working, f"{root}/archive", run, BUCKETS, existing=source.table("table_directory"), fingerprint=True
    )
    return source, plan, tables, result, counts


def archive_and_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive per entity, verify, then purge the archived rows from working copies."""
    _, _, _, _, counts = _archive_and_purge(spark, data_dir, "retention-move")
    rows = [(t, b, b - a, a) for t, (b, a) in counts.items()]
    return spark.createDataFrame(
        rows, "table_name string, n_rows_before long, n_rows_removed long, n_rows_after long"
    )


def purge_remainder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a purge: remainder plus archived rows (once per source occurrence) equals the source."""
    source, plan, tables, result, _ = _archive_and_purge(spark, data_dir, "retention-check")
    parts = []
    for table in arch.plan_tables(plan):
        original = source.table(table)
        union = tables[table].read().unionAll(restore.archived_once(spark, result.info, table, original.schema))
        parts.append(
            multiset_counts(original, union, fingerprint=True).select(
                F.lit(table).alias("table_name"),
                F.col("n_expected").alias("n_source"),
                F.col("n_actual").alias("n_union"),
                (F.col("n_missing") + F.col("n_extra")).alias("n_diff"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", F.col("n_diff") == 0)


def dangling_references_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purged projects that remaining projects or log rows still refer to."""
    source, _, tables, result, _ = _archive_and_purge(spark, data_dir, "retention-references")
    stored = arch.read_slices(spark, result.info, "projects", source.table("projects").schema)
    purged = stored.groupBy("project_id").agg(F.array_sort(F.collect_set("chapter")).alias("chapters"))

    def references(table: str, column: str, name: str) -> DataFrame:
        rows = tables[table].read().where(F.col(column).isNotNull())
        return rows.groupBy(F.col(column).alias("project_id")).agg(F.count(F.lit(1)).alias(name))

    children = references("projects", "parent_id", "n_child_projects")
    logged = references("activity_log", "project_id", "n_log_rows")
    counts = children.join(logged, "project_id", "full").na.fill(0, ["n_child_projects", "n_log_rows"])
    return counts.join(purged, "project_id").select("project_id", "n_child_projects", "n_log_rows", "chapters")


def purge_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity log without the selected projects' rows, written as a new version of a working copy."""
    source, plan, root = _setup(spark, data_dir, "purge")
    keys = entities.select_entity_keys(source, plan.chapter("projects"))
    table = working_copies(spark, source, ["activity_log"], root)["activity_log"]
    remainder = slicing.purge_by_keys(table.read(), "project_id", keys)
    table.commit(table.replace(remainder), "base", label="purge:projects")
    return table.read()


def restore_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch archive restored into purged working copies; each table ends equal to its source."""
    source, plan, root = _setup(spark, data_dir, "restore")
    names = sorted(arch.plan_tables(plan))
    tables = working_copies(spark, source, names, f"{root}/tables")
    result = arch.archive(plan, StoreSource(tables, source), f"{root}/archive", "retention-batch", arch.BATCH)
    pending = arch.purge_remainders(plan, tables, result.keys)
    for t, path in pending.items():
        tables[t].commit(path, "base", label="purge")
    appended = restore.restore_batch(spark, result.info, tables, uuid.uuid4().hex[:8], f"{root}/owned")
    rows = [(t, appended.get(t, 0), tables[t].read().count()) for t in names]
    return spark.createDataFrame(rows, "table_name string, n_rows_restored long, n_rows_after long")


# Selectors of the selective restore: a time window and a list of ids.
RESTORE_WINDOW = ("2023-01-01 00:00:00", "2024-12-31 23:59:59.999999")
RESTORE_IDS = ["1", "10", "007", "zz-unknown"]


def restore_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore only the tenants picked by time and id from a per-entity run."""
    source, plan, root = _setup(spark, data_dir, "restore")
    tenants_plan = replace(plan, chapters=(plan.chapter("tenants"),))
    names = sorted(arch.plan_tables(tenants_plan))
    tables = working_copies(spark, source, names, f"{root}/tables")
    result, _ = arch.archive_and_purge(
        tenants_plan, tables, StoreSource(tables, source), f"{root}/archive", "retention-tenants", BUCKETS
    )
    small_ids = (
        result.keys["tenants"].where(F.col(ENTITY_ID) < 100).select(F.col(ENTITY_ID).cast("string").alias("id"))
    )
    ids = RESTORE_IDS + [r["id"] for r in small_ids.collect()]
    selected = restore.select_entities(
        spark, result.info, "tenants", start=RESTORE_WINDOW[0], end=RESTORE_WINDOW[1], ids=ids
    )
    restored = restore.restore_selected(spark, result.info, "tenants", tables, uuid.uuid4().hex[:8], selected)
    return restored.groupBy("table_name", ENTITY_ID).agg(F.sum("n_rows").alias("n_rows"))


def restore_shared_rows_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects archived by both chapters, restored once per project id."""
    source, plan, root = _setup(spark, data_dir, "restore")
    shared = replace(
        plan,
        chapters=tuple(replace(c, steps=tuple(s for s in c.partial_steps() if s.source_table == "projects")) for c in plan.chapters),
        hooks=(),
    )
    tables = working_copies(spark, source, ["projects"], f"{root}/tables")
    result, _ = arch.archive_and_purge(shared, tables, StoreSource(tables, source), f"{root}/archive", "retention-projects", BUCKETS)
    held = restore.restore_shared_once(spark, result.info, "projects", ["project_id"], tables["projects"], "once")
    restored = tables["projects"].read().join(held.select("project_id"), "project_id", "left_semi")
    copies = restored.groupBy("project_id").agg(F.count(F.lit(1)).cast("long").alias("copies"))
    return copies.join(held, "project_id").select("project_id", "copies", "chapters")


def streaming_archive_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log archived as a stream for the selected tenants, started twice.

    The second start resumes from the saved progress and finds nothing new,
    so every row is archived exactly once.
    """
    from strongbox.streaming.archive_log import archived_log_sizes, start_log_archive

    source, plan, root = _setup(spark, data_dir, "stream")
    keys = entities.select_entity_keys(source, plan.chapter("tenants"))
    schema = source.table("activity_log").schema
    for _ in range(2):
        q = start_log_archive(
            spark, data_dir, schema, keys, "tenant_id", f"{root}/archive", f"{root}/checkpoint",
            file_glob="activity_log.parquet",
        )
        q.awaitTermination()
    sizes = archived_log_sizes(spark, f"{root}/archive", schema, "ingested_at")
    return sizes.select(F.col(ENTITY_ID).cast("bigint").alias(ENTITY_ID), "n_rows", "bytes", "last_ingested_at")
