"""Restores: append archived rows back to working tables.

Appends go by column position after the target's names and types are checked.
Each append is labelled with the restore and step it belongs to, so running
the same restore again skips what was already appended and finishes the rest.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.operators.archive import (
    BUCKET, PER_ENTITY, RunInfo, archived_owners, archived_table_sizes, read_catalog, read_slices, require_intact,
)
from strongbox.operators.catalog import date_condition, ids_frame
from strongbox.operators.slicing import ENTITY_ID, matched_keys
from strongbox.plans.plan import HOOK, TABLE
from strongbox.sources.catalog_table import CatalogTable
from strongbox.sources.store import VersionedTable

#: Most selected entities whose ids are given to the scan of archived rows.
PUSHED_IDS = 100


def restore_order(info: RunInfo, chapter: str | None = None) -> list[dict]:
    """The run's written steps in load order: hooks in reverse plan order, then
    partial steps in plan order (chapter by chapter)."""
    steps = [s for s in info.steps if s.get("step") and (chapter is None or s["chapter"] == chapter)]
    hooks = sorted((s for s in steps if s["kind"] == HOOK), key=lambda s: (s["chapter"], -s["position"]))
    partial = sorted((s for s in steps if s["kind"] != HOOK), key=lambda s: (s["chapter"], s["position"]))
    return hooks + partial


def archived_once(spark: SparkSession, info: RunInfo, table: str, schema: T.StructType) -> DataFrame:
    """A run's archived rows of one source table, each as often as the source held it.

    A step archived exactly the rows whose key is among its chapter's stored
    keys, so a later step's row is dropped when an earlier step's key says that
    it is there already. Only keys are joined, never whole rows.
    """
    stored = read_slices(spark, info, table, schema)
    steps = [s for s in restore_order(info) if s["source_table"] == table]
    out = spark.createDataFrame([], schema)
    for i, step in enumerate(steps):
        rows = stored.where((F.col("chapter") == step["chapter"]) & (F.col("step") == step["step"]))
        rows = rows.select(*[F.col(f"`{c}`") for c in schema.names])
        for earlier in steps[:i]:
            name = f"{earlier['chapter']}.{earlier['step']}" if earlier.get("owners") else earlier["chapter"]
            keys = matched_keys(spark.read.parquet(f"{info.attempt_dir}/keys/{name}"), "__held")
            rows = rows.join(keys, F.col(earlier["key_column"]) == F.col("__held"), "left_anti")
        out = out.unionAll(rows) if i else rows
    return out


def recreate_tables(spark: SparkSession, info: RunInfo, targets: dict[str, VersionedTable]) -> None:
    """Creates each archived whole table among ``targets`` from its stored schema and rows.

    Every target is checked first: one that exists with another schema stops
    the restore before anything changes; one with the same schema stays as it is.
    """
    names = sorted({s["source_table"] for s in info.steps if s.get("kind") == TABLE} & set(targets))
    for name in names:
        if targets[name].exists():
            targets[name].check_schema(spark.createDataFrame([], info.table_schema(name)))
    for name in names:
        if not targets[name].exists():
            targets[name].create(spark.read.schema(info.table_schema(name)).parquet(f"{info.attempt_dir}/tables/{name}"))


def restore_batch(
    spark: SparkSession,
    info: RunInfo,
    tables: dict[str, VersionedTable | CatalogTable],
    restore_id: str,
    tables_root: str | None = None,
    only: list[str] | None = None,
) -> dict[str, int]:
    """Appends every slice of a run to the table its step names; recreates whole tables.

    A target read by several chapters or steps gets the multiset union of
    their slices, so a row two chapters archived comes back once per source
    occurrence. ``only`` limits the restore to some target tables. Running
    the same ``restore_id`` again appends only what is still missing.
    Before the first append, all targets' schemas are checked, and all slices
    against the digests that the run recorded. ``tables`` can be versioned tables
    or tables of the session catalog. Returns the rows appended per target by
    this call.
    """
    order = restore_order(info)
    targets: list[str] = []
    for s in order:
        if s["source_table"] not in targets and (only is None or s["source_table"] in only):
            targets.append(s["source_table"])
    for table in targets:
        tables[table].check_schema(spark.createDataFrame([], info.table_schema(table)))
    require_intact(spark, info)
    appended = {}
    for table in targets:
        rows = archived_once(spark, info, table, info.table_schema(table))
        appended[table] = tables[table].append_counted(rows, label=f"{restore_id}:{info.run}:{table}")
    if tables_root is not None:
        names = {s["source_table"] for s in info.steps if s.get("kind") == TABLE}
        recreate_tables(spark, info, {n: VersionedTable(spark, f"{tables_root.rstrip('/')}/{n}") for n in names})
    return appended


def select_entities(
    spark: SparkSession,
    info: RunInfo,
    chapter: str,
    start: datetime | date | str | None = None,
    end: datetime | date | str | None = None,
    ids: list[str] | DataFrame | None = None,
    attributes: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Catalog rows of one chapter of a run passing every given selector (ANDed).

    ``ids`` is a list, or a frame with one column of text for ids that come from data.
    """
    cat = read_catalog(spark, info).where(F.col("chapter") == F.lit(chapter))
    if start is not None or end is not None:
        cat = cat.where(date_condition(start, end))
    if attributes:
        amap = F.col("attributes")
        for sel in attributes:
            key, value = sel.split("=", 1)
            cat = cat.where(F.coalesce(F.try_element_at(amap, F.lit(key)) == F.lit(value), F.lit(False)))
    if ids is not None:
        wanted = ids.toDF("__id") if isinstance(ids, DataFrame) else ids_frame(spark, ids)
        cat = cat.join(wanted, F.col("id") == F.col("__id"), "left_semi")
    return cat


def any_of(ids: list[str]) -> Column:
    """Whether the entity is one of ``ids``, in lists short enough for Parquet to look up each id in Bloom filters."""
    groups = [ids[i : i + 10] for i in range(0, len(ids), 10)]
    return reduce(or_, (F.col(ENTITY_ID).isin(g) for g in groups), F.lit(False))


def restore_selected(
    spark: SparkSession,
    info: RunInfo,
    chapter: str,
    tables: dict[str, VersionedTable],
    restore_id: str,
    selected: DataFrame,
    owned: dict[str, VersionedTable] | None = None,
) -> DataFrame:
    """Appends the selected entities' archived rows: hooks first, then partial steps, then whole tables.

    ``selected`` has ``id`` and ``entity_bucket`` (from :func:`select_entities`).
    The buckets that hold them are first checked against the run's digests.
    Slices are read with filters on chapter, step and bucket, so only the
    selected entities' bucket folders are read. Up to ``PUSHED_IDS`` ids are
    also given to the scan, where statistics and Bloom filters of ``entity_id``
    skip the data of other entities; more are joined only. A repeated call with the same
    ``restore_id`` and entities appends only what is missing; other entities
    are another restore. The archived tables among ``owned`` that a selected entity
    owns are recreated, once however many own them. Returns ``kind, table_name,
    entity_id, n_rows`` of what was restored; a whole table counts for each owner.
    """
    if info.layout != PER_ENTITY:
        raise ValueError("selective restore needs a per-entity archive")
    order = restore_order(info, chapter)
    for s in order:
        tables[s["source_table"]].check_schema(spark.createDataFrame([], info.table_schema(s["source_table"])))
    wanted = selected.select(F.col("id").alias("__sid"), F.col(BUCKET).alias("__sb")).distinct()
    chosen = wanted.agg(F.count("*"), F.bit_xor(F.xxhash64("__sid")), F.collect_set("__sb")).first()
    require_intact(spark, info, chapter, chosen[2])
    held_here = any_of([r["__sid"] for r in wanted.collect()]) if chosen[0] <= PUSHED_IDS else F.lit(True)
    reports = []
    for s in order:
        table = s["source_table"]
        data_cols = [f.name for f in info.table_schema(table).fields]
        stored = read_slices(spark, info, table).where((F.col("chapter") == chapter) & (F.col("step") == s["step"]) & held_here)
        rows = stored.join(wanted, (F.col(ENTITY_ID) == F.col("__sid")) & (F.col(BUCKET) == F.col("__sb")), "left_semi")
        label = f"{restore_id}:{info.run}:{chapter}:{s['step']}:{chosen[0]}:{chosen[1]}"
        tables[table].append(rows.select(*[F.col(f"`{c}`") for c in data_cols]), label=label)
        counted = rows.groupBy(ENTITY_ID).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        reports.append(counted.select(F.lit(s["kind"]).alias("kind"), F.lit(table).alias("table_name"), ENTITY_ID, "n_rows"))
    if owned:
        held = archived_owners(spark, info).where(F.col("chapter") == chapter).join(wanted, F.col(ENTITY_ID) == F.col("__sid"), "left_semi")
        held = held.where(F.col("table_name").isin(*owned))
        names = [r["table_name"] for r in held.select("table_name").distinct().collect()]
        recreate_tables(spark, info, {n: owned[n] for n in names})
        sized = held.join(archived_table_sizes(spark, info), "table_name")
        reports.append(sized.select(F.lit(TABLE).alias("kind"), "table_name", ENTITY_ID, "n_rows").distinct())
    out = spark.createDataFrame([], "kind string, table_name string, entity_id string, n_rows bigint")
    for r in reports:
        out = out.unionByName(r)
    return out.groupBy("kind", "table_name", ENTITY_ID).agg(F.sum("n_rows").cast("long").alias("n_rows"))


def restore_shared_once(
    spark: SparkSession,
    info: RunInfo,
    table: str,
    row_key: list[str],
    target: VersionedTable,
    restore_id: str,
) -> DataFrame:
    """Restores a step several chapters archived, one copy per declared row key.

    Rows whose key the target already holds are not appended again. Returns
    ``row key..., chapters`` for the restored rows: how many chapters held each.
    """
    data_cols = target.schema.names
    stored = read_slices(spark, info, table, target.schema)
    held = stored.groupBy(*row_key).agg(F.countDistinct("chapter").cast("int").alias("chapters"))
    one_each = stored.select(*[F.col(f"`{c}`") for c in data_cols]).dropDuplicates(row_key)
    present = target.read().select(*row_key)
    fresh = one_each.join(present, row_key, "left_anti")
    target.append(fresh, label=f"{restore_id}:{info.run}:{table}:once")
    return held
