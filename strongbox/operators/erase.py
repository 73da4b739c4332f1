"""Erasure: remove the rows of some owners from working tables and from an archive run.

Both places are rewritten without those rows, and the storage that still holds
them is freed: old table versions, and the run's earlier attempts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.operators import archive as arch
from strongbox.operators.archive import RunInfo
from strongbox.operators.slicing import ENTITY_ID, purge_by_keys
from strongbox.plans.plan import TABLE
from strongbox.sources import fs
from strongbox.sources.store import VersionedTable


def erase_from_tables(tables: dict[str, VersionedTable], owner_column: str, erased: DataFrame) -> dict[str, tuple[int, int]]:
    """Removes every row whose ``owner_column`` is an ``entity_id`` of ``erased`` and frees the old versions.

    ``erased`` must not be read from the tables themselves. Returns the rows
    before and after, per table.
    """
    counts = {}
    for name, table in tables.items():
        rows, through = table.snapshot()
        before = rows.count()
        path = table.replace(purge_by_keys(rows, owner_column, erased))
        table.commit(path, "base", label="erasure", through=through)
        table.remove_superseded()
        counts[name] = before, table.read().count()
    return counts


def erase_from_archive(
    spark: SparkSession, info: RunInfo, owner_column: str, erased: DataFrame, entities: DataFrame
) -> tuple[RunInfo, list[str]]:
    """Rewrites a per-entity run without the rows whose ``owner_column`` is an ``entity_id`` of ``erased``.

    ``entities`` (``chapter, id``) leave the catalog. Whole tables stay while an
    entity that is left owns them. The rewritten run gets a manifest with its
    new row counts, which replaces the earlier one; only then are the earlier
    manifest and all other attempts of the run deleted. Folders that another
    session made are not deleted but returned, for whoever keeps the storage.
    """
    base = f"{info.root.rstrip('/')}/{info.run}"
    attempts = fs.list_dirs(spark, f"{base}/attempts")
    first = info.attempt.partition("-")[0]
    revision = 1 + max((int(a.partition("-")[2] or 0) for a in attempts if a.partition("-")[0] == first), default=0)
    new = replace(info, attempt=f"{first}-{revision:04d}")
    fs.claim(spark, new.attempt_dir)
    gone = entities.select(F.col("chapter").alias("__chapter"), F.col("id").alias("__id"))

    steps = [s for s in info.steps if s.get("step")]
    for table in sorted({s["source_table"] for s in steps}):
        if fs.exists(spark, info.slice_path(table)):
            arch.store_slices(purge_by_keys(arch.read_slices(spark, info, table), owner_column, erased), new.slice_path(table))
    catalog = arch.read_catalog(spark, info)
    catalog.join(gone, (F.col("chapter") == F.col("__chapter")) & (F.col("id") == F.col("__id")), "left_anti").write.parquet(new.catalog_path)
    # Key sets say which rows each step took; where they are not owners, rows of others may still depend on them.
    owner_chapters = {s["chapter"] for s in info.steps if s["chapter_key"] == owner_column}
    for name in fs.list_dirs(spark, f"{info.attempt_dir}/keys"):
        keys = spark.read.parquet(f"{info.attempt_dir}/keys/{name}")
        if "created_at" in keys.columns:
            keys = keys.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
        if name.partition(".")[0] in owner_chapters:
            keys = purge_by_keys(keys, ENTITY_ID, erased)
        keys.write.parquet(f"{new.attempt_dir}/keys/{name}")
    owners = arch.archived_owners(spark, info)
    left = owners.join(gone, (F.col("chapter") == F.col("__chapter")) & (F.col(ENTITY_ID) == F.col("__id")), "left_anti")
    left.write.parquet(f"{new.attempt_dir}/owners")
    owned = {(r["chapter"], r["table_name"]) for r in left.select("chapter", "table_name").distinct().collect()}
    for table in sorted({table for _, table in owned}):
        spark.read.schema(info.table_schema(table)).parquet(f"{info.attempt_dir}/tables/{table}").write.parquet(f"{new.attempt_dir}/tables/{table}")

    tables = sorted({s["source_table"] for s in steps})
    sizes = arch.record_digests(spark, new, tables)
    entities_left = {r["chapter"]: r["count"] for r in arch.read_catalog(spark, new).groupBy("chapter").count().collect()}
    rows = []
    for s in info.steps:
        s = {**s, "attempt": new.attempt, "n_entities": entities_left.get(s["chapter"], 0)}
        if s["step"]:
            s |= sizes.get((s["chapter"], s["step"]), {"n_rows": 0, "bytes": 0, "digest": None})
        if s["kind"] != TABLE or (s["chapter"], s["source_table"]) in owned:
            rows.append(s)
    earlier = arch.manifest_dirs(spark, info.root, info.run)
    arch.write_manifest(spark, info.root.rstrip("/"), info.run, new.attempt, rows)
    others = []
    for folder in earlier + [f"{base}/attempts/{a}" for a in attempts]:
        if fs.made_here(folder):
            fs.remove_own(spark, folder)
        else:
            others.append(folder)
    return arch.run_info(spark, info.root, info.run), others
