"""Sizing: how many rows and logical bytes a plan, a table or a namespace holds.

Every figure is an aggregate over a join with the key set, so partial
(map-side) aggregation shrinks the data before any shuffle and a hot entity
costs no more than its share of the scan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from strongbox.functions.sizes import bytes_to_gb, pretty_size, row_bytes
from strongbox.operators.slicing import CHILD_KEY, ENTITY_ID, linked_keys, slice_by_keys
from strongbox.plans.plan import Chapter, Plan, Step
from strongbox.sources.tables import TableSource

def slice_stats(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row ``n_rows, bytes``; an empty input gives 0 and 0."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(row_bytes(df.schema, exclude)), F.lit(0)).cast("long").alias("bytes"),
    )


def with_size(df: DataFrame, bytes_col: str = "bytes", name: str = "size") -> DataFrame:
    return df.withColumn(name, pretty_size(F.col(bytes_col)))


def _labels(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.createDataFrame(rows, schema)


def slice_size(df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """One row ``n_rows, bytes`` of the selected entities' rows, summed by key before the join."""
    per_key = df.groupBy(F.col(key_column).alias(ENTITY_ID)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(row_bytes(df.schema)).alias("bytes")
    )
    return slice_by_keys(per_key, ENTITY_ID, keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "bytes"))
    )


def chapter_owners(keys: dict[str, DataFrame]) -> DataFrame:
    """``chapter, entity_id`` of all chapters; ids of different types become text."""
    types = {dict(k.dtypes)[ENTITY_ID] for k in keys.values()}
    id_type = types.pop() if len(types) == 1 else "string"
    parts = [k.select(F.lit(name).alias("chapter"), F.col(ENTITY_ID).cast(id_type).alias(ENTITY_ID)) for name, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_entity_step_sizes(plan: Plan, source: TableSource, keys: dict[str, DataFrame], per_entity: bool = True) -> DataFrame:
    """``chapter, step, entity_id, n_rows, bytes`` for entities with at least one row.

    Each source table is read once, and its rows are summed by key before they
    meet the key sets: the shuffles carry keys and figures, and a hot entity is
    one row per task. Without ``per_entity`` the figures are totals per chapter
    and step (no ``entity_id``).
    """
    by_table: dict[str, list[tuple[str, Step]]] = {}
    for chapter in plan.chapters:
        for step in plan.slice_steps(chapter):
            by_table.setdefault(step.source_table, []).append((chapter.name, step))
    owners = chapter_owners(keys)
    id_type = dict(owners.dtypes)[ENTITY_ID]
    out = source.spark.createDataFrame([], f"chapter string, step string, {ENTITY_ID} {id_type}, n_rows bigint, bytes bigint")
    for table, uses in by_table.items():
        df = source.table(table)
        for ch, st in (use for use in uses if use[1].owners):
            per_key = df.groupBy(F.col(st.key_column).alias(CHILD_KEY)).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row_bytes(df.schema)).alias("bytes"))
            linked = per_key.join(linked_keys(source, st.owners, keys[ch]), CHILD_KEY)
            sums = linked.groupBy(F.col(ENTITY_ID).cast(id_type).alias(ENTITY_ID)).agg(F.sum("n_rows").alias("n_rows"), F.sum("bytes").cast("long").alias("bytes"))
            out = out.unionByName(sums.select(F.lit(ch).alias("chapter"), F.lit(st.name).alias("step"), "*"))
        uses = [use for use in uses if not use[1].owners]
        if not uses:
            continue
        owned = F.array(
            *[
                F.struct(F.lit(ch).alias("chapter"), F.lit(st.name).alias("step"), F.col(st.key_column).try_cast(id_type).alias(ENTITY_ID))
                for ch, st in uses
            ]
        )
        narrow = df.select(row_bytes(df.schema).alias("__bytes"), F.inline(owned)).where(F.col(ENTITY_ID).isNotNull())
        out = out.unionByName(
            narrow.groupBy("chapter", "step", ENTITY_ID).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("__bytes").cast("long").alias("bytes"))
        )
    sized = out.join(owners, ["chapter", ENTITY_ID]).select("chapter", "step", ENTITY_ID, "n_rows", "bytes")
    if per_entity:
        return sized
    return sized.groupBy("chapter", "step").agg(F.sum("n_rows").alias("n_rows"), F.sum("bytes").alias("bytes"))


def owned_table_names(plan: Plan, source: TableSource, keys: dict[str, DataFrame], chapter: Chapter) -> DataFrame:
    """``entity_id, table_name``: distinct non-NULL names the chapter's table steps list."""
    parts = []
    for step in chapter.table_steps():
        registry = source.table(step.source_table)
        key = step.key_column or chapter.key_column
        owned = registry.join(
            keys[chapter.name].select(F.col(ENTITY_ID).alias("__k")), F.col(key) == F.col("__k"), "inner"
        )
        parts.append(
            owned.where(F.col("table_name").isNotNull()).select(F.col("__k").alias(ENTITY_ID), "table_name")
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def inspection_report(
    plan: Plan,
    source: TableSource,
    keys: dict[str, DataFrame],
    owned_sizes: DataFrame | None = None,
) -> DataFrame:
    """Rows and bytes each step, hook and owned table of the plan would move.

    One row per chapter and partial step (``partial``), per chapter and hook
    (``hook/partial``) and per chapter and owned table (``table``). Steps with
    no rows, and chapters with no entities, still get a row of zeros.
    ``owned_sizes`` (``table_name, n_rows, bytes``) sizes owned tables that
    exist; the others get NULL.
    """
    spark = source.spark
    expected = []
    for chapter in plan.chapters:
        for step in chapter.partial_steps():
            expected.append((chapter.name, step.name, "partial", step.source_table))
        for hook in plan.active_hooks():
            expected.append((chapter.name, hook.name, "hook/partial", hook.source_table))
    labels = _labels(spark, expected, ["chapter", "step", "type", "table_name"])
    totals = per_entity_step_sizes(plan, source, keys, per_entity=False)
    steps = labels.join(totals, ["chapter", "step"], "left").select(
        "chapter",
        "type",
        "table_name",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )
    parts = [steps]
    for chapter in plan.chapters:
        owned = owned_table_names(plan, source, keys, chapter)
        if owned is None:
            continue
        names = owned.select("table_name").distinct()
        if owned_sizes is not None:
            names = names.join(owned_sizes.select("table_name", "n_rows", "bytes"), "table_name", "left")
        else:
            names = names.select(
                "table_name", F.lit(None).cast("long").alias("n_rows"), F.lit(None).cast("long").alias("bytes")
            )
        parts.append(
            names.select(F.lit(chapter.name).alias("chapter"), F.lit("table").alias("type"), "table_name", "n_rows", "bytes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_size(out)


def inspection_totals(report: DataFrame) -> DataFrame:
    """``n_report_rows, total_bytes, total_size`` of an inspection report."""
    return report.agg(
        F.count(F.lit(1)).cast("long").alias("n_report_rows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    ).withColumn("total_size", pretty_size("total_bytes"))


def entity_sizes(
    plan: Plan, source: TableSource, keys: dict[str, DataFrame], steps: bool = True
) -> DataFrame:
    """Per chapter, selected entity and step: ``n_rows`` and ``bytes``, 0 when none.

    Every selected entity gets a row for every partial step and hook of its
    chapter. Without ``steps`` the figures are summed per entity.
    """
    sized = per_entity_step_sizes(plan, source, keys)
    steps_of = _labels(source.spark, [(c.name, s.name) for c in plan.chapters for s in plan.slice_steps(c)], ["chapter", "step"])
    grid = chapter_owners(keys).join(F.broadcast(steps_of), "chapter")
    out = grid.join(sized, ["chapter", ENTITY_ID, "step"], "left").select(
        "chapter",
        ENTITY_ID,
        "step",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )
    if steps:
        return out
    return out.groupBy("chapter", ENTITY_ID).agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("bytes").cast("long").alias("bytes")
    )


def hooks_only(plan: Plan) -> Plan:
    """The plan with its chapters' own steps removed, leaving the shared hooks."""
    return replace(plan, chapters=tuple(replace(c, steps=()) for c in plan.chapters))


def hook_sizes_per_entity(plan: Plan, source: TableSource, keys: dict[str, DataFrame]) -> DataFrame:
    """``chapter, entity_id, n_rows, bytes`` of the plan's hooks, 0 for entities without rows."""
    sized = per_entity_step_sizes(hooks_only(plan), source, keys)
    hook_names = [h.name for h in plan.active_hooks()]
    sized = sized.where(F.col("step").isin(hook_names)).groupBy("chapter", ENTITY_ID).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("bytes").alias("bytes")
    )
    return chapter_owners(keys).join(sized, ["chapter", ENTITY_ID], "left").select(
        "chapter",
        ENTITY_ID,
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )


def top_k_per_group(
    df: DataFrame, group: str, order: list, k: int, tiebreak: str, spread: int = 64
) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, ranked 1..k in column ``rank``.

    A first pass ranks inside ``spread`` hash slices of each group and keeps
    ``k`` rows per slice, so no task ever sorts a whole large group; the
    second pass ranks at most ``k * spread`` rows per group.
    """
    slice_col = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(spread))
    w1 = Window.partitionBy(F.col(group), slice_col).orderBy(*order)
    first = df.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r")
    w2 = Window.partitionBy(group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def largest_entities(per_entity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities of each chapter with the most bytes, and their share of it."""
    totals = per_entity.groupBy("chapter").agg(F.sum("bytes").alias("__total"))
    top = top_k_per_group(per_entity, "chapter", [F.desc("bytes"), F.asc(ENTITY_ID)], k, ENTITY_ID)
    return top.join(totals, "chapter").select(
        "chapter",
        F.col("rank").cast("int").alias("rank"),
        ENTITY_ID,
        "n_rows",
        "bytes",
        F.when(F.col("__total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("bytes") / F.col("__total"))
        .alias("share"),
    )


def size_quantiles(per_entity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per chapter: exact entity count and maximum, approximate p50, p90 and p99 of bytes.

    ``percentile_approx`` keeps a mergeable sketch per task, so the whole
    chapter never sits in one place; its rank error is at most
    ``n_entities / accuracy``.
    """
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return per_entity.groupBy("chapter").agg(
        F.count(F.lit(1)).cast("long").alias("n_entities"),
        q.alias("__q"),
        F.max("bytes").cast("long").alias("max"),
    ).select(
        "chapter",
        "n_entities",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
        "max",
    )


def listed_table_names(directory: DataFrame, namespace: str | None = None, schema: str | None = None) -> list[tuple[str, str, str]]:
    """``(namespace, schema_name, table_name)`` rows of a table directory.

    A directory has one row per table, so it is configuration-sized.
    """
    d = directory
    if namespace is not None:
        d = d.where(F.col("namespace") == F.lit(namespace))
    if schema is not None:
        d = d.where(F.col("schema_name") == F.lit(schema))
    rows = d.select("namespace", "schema_name", "table_name").distinct().collect()
    return sorted((r["namespace"], r["schema_name"], r["table_name"]) for r in rows)


def whole_table_sizes(source: TableSource, names: list[str]) -> DataFrame:
    """``table_name, n_rows, bytes`` for each named table, one aggregate per table."""
    parts = [slice_stats(source.table(n)).select(F.lit(n).alias("table_name"), "n_rows", "bytes") for n in names]
    if not parts:
        schema = "table_name string, n_rows bigint, bytes bigint"
        return source.spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_sizes(source: TableSource, directory: DataFrame, namespace: str, schema: str) -> DataFrame:
    """Every table the directory lists for ``namespace.schema``, with rows, bytes and size."""
    names = sorted({t for _, _, t in listed_table_names(directory, namespace, schema)})
    return with_size(whole_table_sizes(source, names))


def schema_total_size(table_sizes_df: DataFrame) -> DataFrame:
    """``n_tables, bytes, size`` summed over a table listing; empty gives 0, 0, '0 B'."""
    return table_sizes_df.agg(
        F.count(F.lit(1)).cast("long").alias("n_tables"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    ).withColumn("size", pretty_size("bytes"))


def database_sizes(source: TableSource, directory: DataFrame) -> DataFrame:
    """Every namespace with no template table: number of tables and total bytes.

    A table listed in two schemas counts in each; each distinct table is
    sized once.
    """
    template = directory.where(F.col("is_template")).select("namespace").distinct()
    listed = directory.join(template, "namespace", "left_anti").select("namespace", "schema_name", "table_name").distinct()
    rows = listed.collect()
    names = sorted({r["table_name"] for r in rows})
    sizes = whole_table_sizes(source, names)
    return with_size(
        listed.join(sizes, "table_name", "left")
        .groupBy("namespace")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_tables"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def total_database_size(database_sizes_df: DataFrame) -> DataFrame:
    """``bytes, gb`` over all namespaces of a database listing."""
    return database_sizes_df.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")).withColumn(
        "gb", bytes_to_gb("bytes")
    )


def sliced_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, bytes`` of several slices."""
    parts = [slice_stats(df).select(F.lit(name).alias("table_name"), "n_rows", "bytes") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hook_totals(plan: Plan, source: TableSource, keys: dict[str, DataFrame]) -> DataFrame:
    """Rows and bytes of each chapter's hook slices, as doubles: ``chapter, n_rows, bytes``; zero where nothing is selected.

    One exact pass, whatever the size: only row sizes and keys leave the scan.
    """
    hooks = [h.name for h in plan.active_hooks()]
    exact = (
        per_entity_step_sizes(hooks_only(plan), source, keys, per_entity=False)
        .where(F.col("step").isin(hooks))
        .groupBy("chapter")
        .agg(F.sum("n_rows").cast("double").alias("n_rows"), F.sum("bytes").cast("double").alias("bytes"))
    )
    names = source.spark.createDataFrame([(c.name,) for c in plan.chapters], "chapter string")
    return names.join(exact, "chapter", "left").select(
        "chapter", F.coalesce("n_rows", F.lit(0.0)).alias("n_rows"), F.coalesce("bytes", F.lit(0.0)).alias("bytes")
    )
