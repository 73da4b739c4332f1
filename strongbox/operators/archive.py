"""Archive runs: write the plan's slices, catalog the entities, close with a manifest.

Layout of one run under an archive root::

    <root>/<run>/attempts/<attempt>/keys/<chapter>/        the materialized key sets
    <root>/<run>/attempts/<attempt>/keys/<chapter>.<step>/  owners of the rows of steps that reach them through other tables
    <root>/<run>/attempts/<attempt>/slices/<source_table>/chapter=<c>/step=<s>[/entity_bucket=<n>]/
    <root>/<run>/attempts/<attempt>/tables/<table>/         whole owned tables
    <root>/<run>/attempts/<attempt>/owners/                 which entity owns which of those tables
    <root>/<run>/attempts/<attempt>/catalog/                one row per chapter and entity
    <root>/<run>/attempts/<attempt>/digests/                rows, bytes and digests of each slice and bucket
    <root>/<run>/manifest-<attempt>/                        written last

A run exists once a manifest folder holds ``_SUCCESS``; the last one in order of names counts. Everything an attempt
writes lives under its own folder, so a stopped attempt is invisible and a
rerun under the same name starts clean without deleting anything. Slices of
every chapter that read the same source table are written by one job from one
scan. In the per-entity layout, rows carry ``entity_id`` and are stored by
``entity_bucket = pmod(xxhash64(entity_id), buckets)`` and sorted by entity, so a
restore of a few entities reads few files; the write is rebalanced so that a
hot entity is split over several tasks instead of one.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.functions.sizes import row_bytes
from strongbox.functions.text import entity_address, split_arguments
from strongbox.operators import entities
from strongbox.operators.audit import DIGESTS, digest_sums, multiset_difference
from strongbox.operators.slicing import ENTITY_ID, linked_keys, matched_keys, slice_for_chapters
from strongbox.plans.plan import Chapter, Plan, Step
from strongbox.sources import fs
from strongbox.sources.store import FrozenSource, VersionedTable
from strongbox.sources.tables import TableSource

BATCH = "batch"
PER_ENTITY = "per_entity"
BUCKET = "entity_bucket"

# Largest number of rows in one archive file, so a hot entity's bucket is
# split into several files instead of one very large one.
MAX_RECORDS_PER_FILE = 5_000_000

# Writer settings: each file of a per-entity archive can tell which entities it lacks.
BLOOM_FILTERS = {f"parquet.bloom.filter.enabled#{ENTITY_ID}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}

# Whole owned tables copied at the same time; each copy is its own Spark job.
PARALLEL_TABLE_COPIES = 4


class RunExists(FileExistsError):
    """The run name already has a manifest; runs are immutable."""


class VerificationFailed(RuntimeError):
    """An archived slice differs from its source slice."""


class DamagedArchive(RuntimeError):
    """Stored slices are not what the run wrote."""


def manifest_dirs(spark: SparkSession, root: str, run: str) -> list[str]:
    base = f"{root.rstrip('/')}/{run}"
    return [
        f"{base}/{d}"
        for d in fs.list_dirs(spark, base)
        if d.startswith("manifest-") and fs.exists(spark, f"{base}/{d}/_SUCCESS")
    ]


def run_exists(spark: SparkSession, root: str, run: str) -> bool:
    return bool(manifest_dirs(spark, root, run))


def read_manifest(spark: SparkSession, root: str, run: str) -> DataFrame:
    dirs = manifest_dirs(spark, root, run)
    if not dirs:
        raise FileNotFoundError(f"run {run!r} has no manifest under {root}")
    return spark.read.schema(MANIFEST_SCHEMA).json(dirs[-1])


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("chapter", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("entity_table", T.StringType()),
        T.StructField("chapter_key", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("filters", T.ArrayType(T.StringType())),
        T.StructField("time_column", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("n_entities", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("key_column", T.StringType()),
        T.StructField("owners", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("n_columns", T.IntegerType()),
        T.StructField("digest", T.StringType()),
    ]
)


@dataclass
class RunInfo:
    """What a manifest says about a run, read once on the driver (plan-sized)."""

    root: str
    run: str
    attempt: str
    layout: str
    buckets: int
    steps: list[dict] = field(default_factory=list)

    @property
    def attempt_dir(self) -> str:
        return f"{self.root.rstrip('/')}/{self.run}/attempts/{self.attempt}"

    def slice_path(self, source_table: str) -> str:
        return f"{self.attempt_dir}/slices/{source_table}"

    @property
    def catalog_path(self) -> str:
        return f"{self.attempt_dir}/catalog"

    def table_schema(self, source_table: str) -> T.StructType:
        for s in self.steps:
            if s["source_table"] == source_table and s["schema"]:
                return T.StructType.fromJson(json.loads(s["schema"]))
        raise KeyError(source_table)


def run_info(spark: SparkSession, root: str, run: str) -> RunInfo:
    rows = [r.asDict() for r in read_manifest(spark, root, run).collect()]
    first = rows[0]
    return RunInfo(root, run, first["attempt"], first["layout"], first["buckets"] or 0, rows)


def bucket_of(entity_id_text, buckets: int):
    return F.pmod(F.xxhash64(entity_id_text), F.lit(buckets)).cast("int")


def slice_storage_schema(source_schema: T.StructType, layout: str) -> T.StructType:
    """Schema of a stored slice dataset, partition columns included."""
    fields = list(source_schema.fields)
    if layout == PER_ENTITY:
        fields = [T.StructField(ENTITY_ID, T.StringType())] + fields
    fields += [T.StructField("chapter", T.StringType()), T.StructField("step", T.StringType())]
    if layout == PER_ENTITY:
        fields.append(T.StructField(BUCKET, T.IntegerType()))
    return T.StructType(fields)


def read_slices(spark: SparkSession, info: RunInfo, source_table: str, source_schema: T.StructType | None = None, **options: str) -> DataFrame:
    """A run's stored slices of one source table, read with the stored schema.

    A run whose chapters selected no entity stored no schema; with the table's
    ``source_schema`` its slices then read as empty.
    """
    schema = slice_storage_schema(source_schema or info.table_schema(source_table), info.layout)
    path = info.slice_path(source_table)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.options(**options).schema(schema).parquet(path)


def slice_digests(spark: SparkSession, info: RunInfo, source_tables: list[str], **options: str) -> DataFrame:
    """``table_name, chapter, step, entity_bucket, n_rows, bytes`` and digests of the slices as they are stored now.

    A batch run has no buckets; theirs is -1.
    """
    out = None
    for table in source_tables:
        schema = info.table_schema(table)
        if info.layout == PER_ENTITY:
            schema = T.StructType([T.StructField(ENTITY_ID, T.StringType()), *schema])
        stored = read_slices(spark, info, table, **options)
        bucket = F.col(BUCKET) if info.layout == PER_ENTITY else F.lit(-1)
        size = F.count(F.lit(1)).cast("long").alias("n_rows"), F.sum(row_bytes(info.table_schema(table))).cast("long").alias("bytes")
        part = stored.groupBy(F.lit(table).alias("table_name"), "chapter", "step", bucket.alias(BUCKET)).agg(*size, *digest_sums(schema))
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], DIGEST_SCHEMA) if out is None else out


DIGEST_SCHEMA = f"table_name string, chapter string, step string, {BUCKET} int, n_rows bigint, bytes bigint, digest_a decimal(38,0), digest_b decimal(38,0)"


def record_digests(spark: SparkSession, info: RunInfo, source_tables: list[str]) -> dict[tuple[str, str], dict]:
    """Stores what the run's slices can be checked against; returns ``n_rows, bytes, digest`` per chapter and step."""
    path = f"{info.attempt_dir}/digests"
    slice_digests(spark, info, source_tables).coalesce(1).write.mode("errorifexists").parquet(path)
    sums = [F.sum(c).alias(c) for c in ("n_rows", "bytes", *DIGESTS)]
    totals = spark.read.schema(DIGEST_SCHEMA).parquet(path).groupBy("chapter", "step").agg(*sums)
    return {(r["chapter"], r["step"]): {"n_rows": r["n_rows"], "bytes": r["bytes"], "digest": f"{r['digest_a']}:{r['digest_b']}"} for r in totals.collect()}


def check_slices(spark: SparkSession, info: RunInfo) -> DataFrame:
    """``chapter, step, n_recorded, n_found, status`` of every slice: ``intact``, ``changed`` or ``missing``.

    Only the archive is read. ``n_found`` is NULL where nothing is left of a slice
    that had rows. A run without stored digests is checked by its row counts.
    """
    steps = [s for s in info.steps if s.get("step")]
    wanted = spark.createDataFrame(
        [(s["chapter"], s["step"], s["n_rows"], s.get("digest")) for s in steps], "chapter string, step string, n_recorded bigint, digest string"
    )
    tolerant = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}
    sums = [F.sum(c).alias(c) for c in ("n_rows", *DIGESTS)]
    found = slice_digests(spark, info, sorted({s["source_table"] for s in steps}), **tolerant).groupBy("chapter", "step").agg(*sums)
    same = (F.col("n_rows") == F.col("n_recorded")) & (F.col("digest").isNull() | (F.concat_ws(":", *DIGESTS) == F.col("digest")))
    nothing = F.col("n_rows").isNull()
    status = F.when(nothing & (F.col("n_recorded") > 0), "missing").when(nothing | same, "intact").otherwise("changed")
    n_found = F.when(nothing & (F.col("n_recorded") == 0), F.lit(0)).otherwise(F.col("n_rows")).cast("bigint")
    return wanted.join(found, ["chapter", "step"], "left").select("chapter", "step", "n_recorded", n_found.alias("n_found"), status.alias("status"))


def require_intact(spark: SparkSession, info: RunInfo, chapter: str | None = None, buckets: list[int] | None = None) -> None:
    """Raises :class:`DamagedArchive` unless the slices are as the run wrote them.

    With ``chapter`` and ``buckets``, only these parts are read and compared.
    """
    if buckets is None:
        bad = check_slices(spark, info).where("status <> 'intact'").collect()
    else:
        tables = sorted({s["source_table"] for s in info.steps if s.get("step") and s["chapter"] == chapter})
        if not any(s.get("digest") for s in info.steps):
            return
        part = (F.col("chapter") == chapter) & F.col(BUCKET).isin(buckets)
        recorded = spark.read.schema(DIGEST_SCHEMA).parquet(f"{info.attempt_dir}/digests").where(part)
        now = slice_digests(spark, info, tables, ignoreCorruptFiles="true", ignoreMissingFiles="true").where(part)
        bad = recorded.exceptAll(now).unionAll(now.exceptAll(recorded)).select("chapter", "step", BUCKET).distinct().collect()
    if bad:
        raise DamagedArchive(f"run {info.run!r} is damaged: {[tuple(r) for r in bad]}")


def read_catalog(spark: SparkSession, info: RunInfo) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(info.catalog_path)


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("chapter", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)


@dataclass
class ArchiveResult:
    info: RunInfo
    keys: dict[str, DataFrame]
    owned: DataFrame | None = None


def materialize_keys(spark: SparkSession, keys: DataFrame, path: str) -> DataFrame:
    """Writes a key set once and reads it back, so every step sees the same entities."""
    keys.write.mode("errorifexists").parquet(path)
    return spark.read.schema(keys.schema).parquet(path)


def step_keys(keys: dict[str, DataFrame], chapter: str, step: Step) -> DataFrame:
    """The key set that a step's rows are matched with: its own links, or the chapter's entities."""
    return keys[f"{chapter}.{step.name}" if step.owners else chapter]


def stored_keys(spark: SparkSession, info: RunInfo, plan: Plan) -> dict[str, DataFrame]:
    """The key sets that an attempt stored, by chapter and by step with owners of its own."""
    names = [c.name for c in plan.chapters] + [f"{c.name}.{s.name}" for c in plan.chapters for s in plan.slice_steps(c) if s.owners]
    return {n: spark.read.parquet(f"{info.attempt_dir}/keys/{n}") for n in names}


def write_table_slices(
    spark: SparkSession,
    attempt_dir: str,
    source_table: str,
    df: DataFrame,
    uses: list[tuple[str, Step]],
    keys: dict[str, DataFrame],
    layout: str,
    buckets: int,
) -> None:
    """Writes every chapter's and step's slice of one source table in one job."""
    targets = [(f"{ch}\u0000{st.name}", st.key_column, step_keys(keys, ch, st)) for ch, st in uses]
    sliced = slice_for_chapters(df, targets, id_as_text=True)
    label = F.col("chapter")
    tagged = sliced.withColumn("step", F.substring_index(label, "\u0000", -1)).withColumn(
        "chapter", F.substring_index(label, "\u0000", 1)
    )
    data_cols = [f"`{c}`" for c in df.columns]
    path = f"{attempt_dir}/slices/{source_table}"
    if layout == PER_ENTITY:
        store_slices(tagged.select(F.col(ENTITY_ID), *data_cols, "chapter", "step", bucket_of(F.col(ENTITY_ID), buckets).alias(BUCKET)), path)
    else:
        store_slices(tagged.select(*data_cols, "chapter", "step"), path)


def store_slices(rows: DataFrame, path: str) -> None:
    """Writes slices by chapter and step and, in the per-entity layout, by bucket and sorted by entity.

    A large bucket is written by several tasks, whose files all span its entities; Bloom
    filters tell a selective restore which of them hold the ones it wants.
    """
    folders = ["chapter", "step"] + ([BUCKET] if BUCKET in rows.columns else [])
    out = rows.hint("rebalance", *folders)
    if BUCKET in folders:
        out = out.sortWithinPartitions(*folders, ENTITY_ID)
    out.write.mode("errorifexists").options(**BLOOM_FILTERS).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*folders).parquet(path)


def copy_whole_tables(
    spark: SparkSession, source: TableSource, names: list[str], root: str, parallel: int = PARALLEL_TABLE_COPIES
) -> dict[str, tuple[T.StructType, int]]:
    """Copies each named table once under ``root``, a bounded number at a time.

    Returns each table's schema and the rows written, read back.
    """
    from concurrent.futures import ThreadPoolExecutor

    def copy(name: str) -> tuple[str, T.StructType, int]:
        whole = source.table(name)
        whole.write.mode("errorifexists").parquet(f"{root}/{name}")
        return name, whole.schema, spark.read.schema(whole.schema).parquet(f"{root}/{name}").count()

    if not names:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        return {name: (schema, n) for name, schema, n in pool.map(copy, names)}


def build_catalog(run: str, chapter: str, keys: DataFrame, attributes: dict[str, str], buckets: int) -> DataFrame:
    """Catalog rows of one chapter: id text, address, time, chapter, attributes, bucket."""
    amap = F.create_map(*[x for k, v in attributes.items() for x in (F.lit(k), F.lit(v))]) if attributes else F.create_map().cast("map<string,string>")
    idt = F.col(ENTITY_ID).cast("string")
    return keys.select(
        idt.alias("id"),
        entity_address(F.lit(run), F.lit(chapter), idt).alias("prefix"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.lit(chapter).alias("chapter"),
        amap.alias("attributes"),
        bucket_of(idt, buckets).alias(BUCKET),
    )


def written_step_sizes(spark: SparkSession, info: RunInfo, source_tables: list[str], per_entity: bool = False) -> DataFrame:
    """Rows and logical bytes of what a run wrote, read back from the archive."""
    parts = []
    for table in source_tables:
        stored = read_slices(spark, info, table)
        src_schema = info.table_schema(table)
        rb = row_bytes(src_schema)
        group = ["chapter", "step"] + ([ENTITY_ID] if per_entity else [])
        parts.append(
            stored.groupBy(*group).agg(
                F.count(F.lit(1)).cast("long").alias("n_rows"), F.coalesce(F.sum(rb), F.lit(0)).cast("long").alias("bytes")
            ).withColumn("table_name", F.lit(table))
        )
    if not parts:
        cols = "chapter string, step string, " + ("entity_id string, " if per_entity else "")
        return spark.createDataFrame([], cols + "n_rows bigint, bytes bigint, table_name string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive(
    plan: Plan,
    source: TableSource,
    root: str,
    run: str,
    layout: str = PER_ENTITY,
    buckets: int = 64,
    arguments: tuple[str, ...] | list[str] = (),
    now: datetime | None = None,
    existing: DataFrame | None = None,
    verify: bool = False,
    after_slices=None,
    fingerprint: bool = False,
    before_manifest=None,
) -> ArchiveResult:
    """Archives a plan as one run and writes its manifest last.

    ``existing`` lists in ``table_name`` the tables that exist in the source;
    owned ones among them are copied whole, once each. With ``verify`` every written
    slice is compared with its source slice before the manifest is written
    (by row hashes with ``fingerprint``, which keeps that shuffle small).
    ``after_slices`` is called after the slices are written, before the
    catalog and manifest; ``before_manifest`` gets the attempt's folder and the
    key sets once everything else is written and verified.
    """
    spark = source.spark
    root = root.rstrip("/")
    if run_exists(spark, root, run):
        raise RunExists(f"run {run!r} already has a manifest")
    attempt = uuid.uuid4().hex[:16]
    attempt_dir = fs.claim(spark, f"{root}/{run}/attempts/{attempt}")
    now = now or datetime.now(timezone.utc)
    attributes = split_arguments(arguments)

    windows = {}
    keys: dict[str, DataFrame] = {}
    for chapter in plan.chapters:
        sel = chapter.selection
        start, end = entities.resolve_window(sel.start, sel.end, now) if sel.time_column else (None, None)
        windows[chapter.name] = start, end
        raw = entities.select_entity_keys(source, chapter, replace(sel, start=start, end=end))
        keys[chapter.name] = materialize_keys(spark, raw, f"{attempt_dir}/keys/{chapter.name}")
    n_entities = {c: k.count() for c, k in keys.items()}
    active = [c for c in plan.chapters if n_entities[c.name] > 0]

    by_table: dict[str, list[tuple[str, Step]]] = {}
    for chapter in active:
        for step in plan.slice_steps(chapter):
            by_table.setdefault(step.source_table, []).append((chapter.name, step))
    for chapter in plan.chapters:
        for step in plan.slice_steps(chapter):
            if step.owners:
                name = f"{chapter.name}.{step.name}"
                links = linked_keys(source, step.owners, keys[chapter.name])
                keys[name] = materialize_keys(spark, links, f"{attempt_dir}/keys/{name}")
    schemas = {}
    for table, uses in by_table.items():
        df = source.table(table)
        schemas[table] = df.schema
        write_table_slices(spark, attempt_dir, table, df, uses, keys, layout, buckets)
    if after_slices is not None:
        after_slices(attempt_dir)

    owned = None
    for chapter in plan.chapters:
        for step in chapter.table_steps():
            registry = source.table(step.source_table)
            k = keys[chapter.name].select(F.col(ENTITY_ID).alias("__k"))
            names = (
                registry.join(k, F.col(step.key_column or chapter.key_column) == F.col("__k"))
                .where(F.col("table_name").isNotNull())
                .select(F.lit(chapter.name).alias("chapter"), F.col("__k").alias(ENTITY_ID), "table_name")
                .distinct()
            )
            owned = names if owned is None else owned.unionByName(names)
    archived_tables: dict[str, int] = {}
    owners_by_chapter: dict[str, set[str]] = {}
    if owned is not None and existing is not None:
        named = owned.select("chapter", "table_name").distinct()
        for r in named.join(existing.select("table_name"), "table_name", "left_semi").collect():
            owners_by_chapter.setdefault(r["chapter"], set()).add(r["table_name"])
        copies = copy_whole_tables(spark, source, sorted(set().union(*owners_by_chapter.values())), f"{attempt_dir}/tables")
        for name, (schema, n_rows) in copies.items():
            schemas[name] = schema
            archived_tables[name] = n_rows
            if verify:
                stored = spark.read.schema(schema).parquet(f"{attempt_dir}/tables/{name}")
                differs = multiset_difference(source.table(name), stored, fingerprint=fingerprint).where("n_missing + n_extra > 0")
                if not differs.isEmpty():
                    raise VerificationFailed(f"the archived copy of {name} differs from the table")
        text_ids = owned.withColumn(ENTITY_ID, F.col(ENTITY_ID).cast("string"))
        text_ids.join(existing.select("table_name"), "table_name", "left_semi").select(*OWNED_COLUMNS).write.parquet(f"{attempt_dir}/owners")

    if layout == PER_ENTITY:
        cats = [build_catalog(run, c.name, keys[c.name], attributes, buckets) for c in plan.chapters]
        cat = cats[0]
        for c in cats[1:]:
            cat = cat.unionByName(c)
        cat.write.mode("errorifexists").parquet(f"{attempt_dir}/catalog")

    info = RunInfo(root, run, attempt, layout, buckets)
    info.steps = [
        {"source_table": t, "schema": s.json()} for t, s in schemas.items()
    ]
    if verify:
        verify_run(spark, info, plan, source, keys, by_table, raise_on_difference=True, fingerprint=fingerprint)

    sizes = record_digests(spark, info, list(by_table))
    created = now.astimezone(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    rows = []
    for chapter in plan.chapters:
        start, end = windows[chapter.name]
        base = dict(
            run=run, book=plan.book, attempt=attempt, layout=layout, buckets=buckets, created_at=created,
            attributes=attributes, chapter=chapter.name, namespace=chapter.namespace, entity_table=chapter.entity_table,
            chapter_key=chapter.key_column, condition=chapter.selection.where, filters=list(chapter.selection.attributes),
            time_column=chapter.selection.time_column, window_start=start, window_end=end, n_entities=n_entities[chapter.name],
        )
        steps = plan.slice_steps(chapter) if chapter in active else []
        for step in steps:
            size = sizes.get((chapter.name, step.name), {"n_rows": 0, "bytes": 0, "digest": None})
            sch = schemas[step.source_table]
            rows.append({**base, "step": step.name, "kind": step.kind, "position": step.position,
                         "source_table": step.source_table, "key_column": step.key_column, "owners": step.owners,
                         **size, "schema": sch.json(), "n_columns": len(sch.fields)})
        for name, n in archived_tables.items():
            if name not in owners_by_chapter.get(chapter.name, set()):
                continue
            rows.append({**base, "step": None, "kind": "table", "position": None, "source_table": name,
                         "key_column": None, "owners": None, "n_rows": n, "bytes": None, "schema": schemas[name].json(),
                         "n_columns": len(schemas[name].fields)})
        if not steps:
            rows.append({**base, "step": None, "kind": None, "position": None, "source_table": None,
                         "key_column": None, "owners": None, "n_rows": None, "bytes": None, "schema": None, "n_columns": None})
    if before_manifest is not None:
        before_manifest(attempt_dir, keys)
    write_manifest(spark, root, run, attempt, rows)
    return ArchiveResult(run_info(spark, root, run), keys, owned)


OWNED_COLUMNS = ("chapter", ENTITY_ID, "table_name")


def write_manifest(spark: SparkSession, root: str, run: str, attempt: str, rows: list[dict]) -> None:
    path = fs.claim(spark, f"{root}/{run}/manifest-{attempt}")
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)


def archived_owners(spark: SparkSession, info: RunInfo) -> DataFrame:
    """``chapter, entity_id, table_name``: who owns the whole tables that a run archived."""
    path = f"{info.attempt_dir}/owners"
    schema = ", ".join(f"{c} string" for c in OWNED_COLUMNS)
    return spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)


def archived_table_sizes(spark: SparkSession, info: RunInfo) -> DataFrame:
    """``table_name, n_rows, bytes`` of the whole tables a run archived, read back."""
    parts = []
    for name in sorted({s["source_table"] for s in info.steps if s.get("kind") == "table"}):
        schema = info.table_schema(name)
        stored = spark.read.schema(schema).parquet(f"{info.attempt_dir}/tables/{name}")
        parts.append(
            stored.agg(
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                F.coalesce(F.sum(row_bytes(schema)), F.lit(0)).cast("long").alias("bytes"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "bytes")
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint, bytes bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_slices(plan: Plan, source: TableSource, keys: dict[str, DataFrame], uses: list[tuple[str, Step]], table: str, layout: str) -> DataFrame:
    """The slices of one source table as the archive should hold them, recomputed from the source."""
    targets = [(f"{ch}\u0000{st.name}", st.key_column, step_keys(keys, ch, st)) for ch, st in uses]
    df = source.table(table)
    sliced = slice_for_chapters(df, targets, id_as_text=True)
    label = F.col("chapter")
    data_cols = [f"`{c}`" for c in df.columns]
    lead = [F.col(ENTITY_ID)] if layout == PER_ENTITY else []
    return sliced.select(
        F.substring_index(label, "\u0000", 1).alias("chapter"),
        F.substring_index(label, "\u0000", -1).alias("step"),
        *lead,
        *data_cols,
    )


def verify_run(
    spark: SparkSession,
    info: RunInfo,
    plan: Plan,
    source: TableSource,
    keys: dict[str, DataFrame],
    by_table: dict[str, list[tuple[str, Step]]],
    raise_on_difference: bool = False,
    fingerprint: bool = False,
) -> DataFrame:
    """Per chapter and step: ``n_missing`` and ``n_extra`` between source slice and archive.

    Each source table is compared in one aggregation over the union of the
    recomputed slices and the stored ones, grouped by chapter and step; with
    ``fingerprint`` rows are compared by hashes (see
    :func:`strongbox.operators.audit.multiset_difference`).
    """
    parts = []
    for table, uses in by_table.items():
        expected = source_slices(plan, source, keys, uses, table, info.layout)
        stored = read_slices(spark, info, table, source.table(table).schema).select(*expected.columns)
        diff = multiset_difference(expected, stored, by=["chapter", "step"], fingerprint=fingerprint)
        labels = spark.createDataFrame([(ch, st.name) for ch, st in uses], "chapter string, step string")
        parts.append(
            labels.join(diff, ["chapter", "step"], "left").select(
                "chapter",
                "step",
                F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
                F.coalesce("n_extra", F.lit(0)).cast("long").alias("n_extra"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "chapter string, step string, n_missing bigint, n_extra bigint, ok boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("ok", (F.col("n_missing") == 0) & (F.col("n_extra") == 0))
    if raise_on_difference:
        bad = out.where(~F.col("ok")).collect()
        if bad:
            raise VerificationFailed(f"archived slices differ from the source: {bad}")
    return out


def plan_tables(plan: Plan, chapters: list[Chapter] | None = None) -> dict[str, list[tuple[str, Step]]]:
    by_table: dict[str, list[tuple[str, Step]]] = {}
    for chapter in chapters if chapters is not None else plan.chapters:
        for step in plan.slice_steps(chapter):
            by_table.setdefault(step.source_table, []).append((chapter.name, step))
    return by_table


def purge_remainders(
    plan: Plan, tables: dict[str, VersionedTable], keys: dict[str, DataFrame], rows: dict[str, DataFrame] | None = None
) -> dict[str, str]:
    """Writes, for each table the plan slices, those of its ``rows`` (by default the current ones)
    that no chapter takes, as a new (not yet visible) version. Returns the new version folders.

    All slices are defined on the unpurged table, so the order of chapters
    and steps does not matter, and a row two chapters take is removed once.
    """
    out = {}
    for table, uses in plan_tables(plan).items():
        remainder = rows[table] if rows else tables[table].read()
        for ch, st in uses:
            k = matched_keys(step_keys(keys, ch, st), "__purge_key")
            remainder = remainder.join(k, F.col(st.key_column) == F.col("__purge_key"), "left_anti")
        out[table] = tables[table].replace(remainder)
    return out


PENDING = "purge.json"
PURGED = "purged.json"


def archive_and_purge(
    plan: Plan,
    tables: dict[str, VersionedTable],
    source: TableSource,
    root: str,
    run: str,
    buckets: int = 64,
    arguments: tuple[str, ...] = (),
    existing: DataFrame | None = None,
    owned: dict[str, VersionedTable] | None = None,
    fingerprint: bool = False,
    after_slices=None,
) -> tuple[ArchiveResult, dict[str, tuple[int, int]]]:
    """Archives per entity from the working tables, verifies, then purges them.

    Archive and purge read the same versions of the tables, so rows appended
    meanwhile are neither archived nor removed. Nothing is removed unless every
    slice was written and verified: the remainders are written first, unseen,
    then the run's manifest, and only then do they replace the versions they
    were made from. A run that stopped after its manifest is finished by
    running it again; one whose purge is complete is refused. ``owned`` holds the working tables that entities may own as
    a whole: those that were archived are dropped, unless they changed
    meanwhile. Returns the archive and, per table, the row counts before
    and after.
    """
    spark = source.spark
    root = root.rstrip("/")
    if run_exists(spark, root, run):
        info = run_info(spark, root, run)
        if not fs.exists(spark, f"{info.attempt_dir}/{PENDING}") or fs.exists(spark, f"{info.attempt_dir}/{PURGED}"):
            raise RunExists(f"run {run!r} is finished")
        result = ArchiveResult(info, stored_keys(spark, info, plan), None)
    else:
        frozen = {t: tables[t].snapshot() for t in plan_tables(plan)}
        whole = {t: table.snapshot() for t, table in (owned or {}).items() if table.exists()}
        if owned is not None:
            existing = spark.createDataFrame([(t,) for t in whole], "table_name string")
        rows = {t: frame for t, (frame, _) in frozen.items()}

        def prepare(attempt_dir: str, keys: dict[str, DataFrame]) -> None:
            pending = purge_remainders(plan, tables, keys, rows)
            plans = {
                t: {"path": path, "through": frozen[t][1], "before": rows[t].count(), "after": spark.read.schema(rows[t].schema).parquet(path).count()}
                for t, path in pending.items()
            }
            dropped = {t: through for t, (_, through) in whole.items()}
            fs.write_text(spark, f"{attempt_dir}/{PENDING}", json.dumps({"purged": plans, "dropped": dropped}))

        result = archive(
            plan, FrozenSource(rows | {t: frame for t, (frame, _) in whole.items()}, source), root, run, PER_ENTITY, buckets, arguments, existing=existing,
            verify=True, fingerprint=fingerprint, after_slices=after_slices, before_manifest=prepare,
        )
    pending = json.loads(fs.read_text(spark, f"{result.info.attempt_dir}/{PENDING}"))
    for table, made in pending["purged"].items():
        if made["path"].rsplit("/", 1)[1] not in {v.path.rsplit("/", 1)[1] for v in tables[table].versions()}:
            tables[table].commit(made["path"], "base", label=f"purge:{run}", through=made["through"])
    for name in {r["source_table"] for r in result.info.steps if r.get("kind") == "table"} & set(owned or ()):
        if owned[name].exists():
            owned[name].drop(pending["dropped"][name])
    fs.write_text(spark, f"{result.info.attempt_dir}/{PURGED}", json.dumps(sorted(pending["purged"])))
    return result, {t: (made["before"], made["after"]) for t, made in pending["purged"].items()}
