"""The archive catalog: one row per archived entity and chapter of a run.

A stored catalog keeps entity times and attributes as text. These functions
read it into typed form and select entities for a restore. Selectors combine
with AND, ids match as whole text, and times compare as timestamps.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.functions.text import attribute_map, entity_address, parse_catalog_time, split_arguments
from strongbox.operators.entities import timestamp_lit


def normalize_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalog: ``run_name, chapter, entity_id, prefix, created_at, attributes``.

    One row per run, chapter and entity. If several rows share these, the
    earliest non-NULL time wins and prefix and attributes come from that row
    (on equal times, the row with the most attributes).
    Ids stay text, so ``007`` stays ``007``.
    """
    typed = raw.select(
        "run_name",
        "chapter",
        "entity_id",
        "prefix",
        parse_catalog_time("created_at").alias("created_at"),
        attribute_map("attributes").alias("attributes"),
        (-F.coalesce(F.size("attributes"), F.lit(-1))).alias("__fewer"),
    )
    # Earliest non-NULL time first; among equal times the row with the most
    # recorded attributes, so a copy that lost its attributes never wins.
    pick = F.struct(F.col("created_at").isNull().alias("n"), "created_at", "prefix", "__fewer")
    return typed.groupBy("run_name", "chapter", "entity_id").agg(
        F.min_by(F.struct("prefix", "created_at", "attributes"), pick).alias("__w")
    ).select("run_name", "chapter", "entity_id", "__w.prefix", "__w.created_at", "__w.attributes")


def run_chapter(raw: DataFrame, run: str, chapter: str) -> DataFrame:
    """Distinct catalog rows of one run and chapter, with the time parsed."""
    return (
        raw.where((F.col("run_name") == F.lit(run)) & (F.col("chapter") == F.lit(chapter)))
        .select(
            "entity_id",
            "prefix",
            parse_catalog_time("created_at").alias("created_at"),
            F.col("attributes").alias("attribute_list"),
        )
    )


def date_condition(start: datetime | date | str | None, end: datetime | date | str | None) -> Column:
    t = F.col("created_at")
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= timestamp_lit(start))
    if end is not None:
        cond = cond & (t <= timestamp_lit(end))
    return cond


def ids_frame(spark: SparkSession, ids: list[str]) -> DataFrame:
    """A one-column DataFrame of selector ids (the user's list, not data)."""
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], T.StructType([T.StructField("__id", T.StringType())]))


def attributes_condition(selectors: list[str] | tuple[str, ...], column: str = "attribute_list") -> Column:
    """Every ``key=value`` selector must be in the row's attributes with that exact value."""
    amap = attribute_map(column)
    cond: Column = F.lit(True)
    for key, value in split_arguments(selectors).items():
        cond = cond & F.coalesce(F.try_element_at(amap, F.lit(key)) == F.lit(value), F.lit(False))
    return cond


def select_catalog(
    raw: DataFrame,
    run: str,
    chapter: str,
    start: datetime | date | str | None = None,
    end: datetime | date | str | None = None,
    ids: list[str] | None = None,
    attributes: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Catalog rows of one run and chapter that pass every given selector.

    Returns ``entity_id, prefix, created_at, attribute_list``; with no
    selector beyond the chapter, all its rows.
    """
    rows = run_chapter(raw, run, chapter)
    if start is not None or end is not None:
        rows = rows.where(date_condition(start, end))
    if attributes:
        rows = rows.where(attributes_condition(attributes))
    if ids is not None:
        wanted = ids_frame(raw.sparkSession, ids)
        rows = rows.join(wanted, F.col("entity_id") == F.col("__id"), "left_semi")
    return rows


def entity_prefixes(raw: DataFrame) -> DataFrame:
    """``run_name, chapter, entity_id, address`` for each distinct archived entity."""
    return (
        raw.select("run_name", "chapter", "entity_id")
        .distinct()
        .withColumn("address", entity_address("run_name", "chapter", "entity_id"))
    )


def attribute_summary(raw: DataFrame) -> DataFrame:
    """Per run, chapter, attribute key and value: how many entities carry it."""
    exploded = raw.select(
        "run_name", "chapter", "entity_id", F.explode(attribute_map("attributes")).alias("attr_key", "attr_value")
    )
    return exploded.groupBy("run_name", "chapter", "attr_key", "attr_value").agg(
        F.countDistinct("entity_id").cast("long").alias("n_entities")
    )


def unarchived(keys: DataFrame, raw: DataFrame, chapter: str) -> DataFrame:
    """Selected entities that no run has archived in ``chapter`` (ids compared as text)."""
    archived = raw.where(F.col("chapter") == F.lit(chapter)).select(F.col("entity_id").alias("__done")).distinct()
    return keys.join(archived, F.col("entity_id").cast("string") == F.col("__done"), "left_anti")


def late_rows(raw: DataFrame, log: DataFrame, run: str, chapter: str, key_column: str, cutoff: str,
              time_column: str = "occurred_at", arrival_column: str = "ingested_at") -> DataFrame:
    """Rows of a run's archived entities that happened before ``cutoff`` but arrived at or after it.

    Those rows missed the archive run, and a purge would strand them.
    """
    archived = (
        raw.where((F.col("run_name") == F.lit(run)) & (F.col("chapter") == F.lit(chapter)))
        .select(F.col("entity_id").alias("__eid"))
        .distinct()
    )
    cut = timestamp_lit(cutoff)
    late = log.where((F.col(time_column) < cut) & (F.col(arrival_column) >= cut))
    joined = late.join(archived, F.col(key_column).cast("string") == F.col("__eid"), "inner")
    return joined.groupBy(F.col("__eid").alias("entity_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_late"),
        F.min(time_column).alias("first_occurred_at"),
        F.max(arrival_column).alias("last_ingested_at"),
    )


def entities_missing_from_source(raw: DataFrame, chapter: str, entities_table: DataFrame, key_column: str) -> DataFrame:
    """Catalog rows of ``chapter`` whose entity no longer exists in its source table.

    Ids compare as text with the key's decimal text, so ``007`` never matches 7.
    Such entities can still be restored, but no new run will select them.
    """
    live = entities_table.select(F.col(key_column).cast("string").alias("__live")).where(F.col("__live").isNotNull()).distinct()
    rows = raw.where(F.col("chapter") == F.lit(chapter)).select("run_name", "chapter", "entity_id").distinct()
    return rows.join(live, F.col("entity_id") == F.col("__live"), "left_anti")
