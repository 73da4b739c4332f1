"""Reports over an archive store's catalog and file listing, and source audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongbox.operators import audit, catalog, files, graph
from strongbox.plans.retention import retention_plan
from strongbox.queries.inspect import _retention
from strongbox.session import parquet_source

# Runs and parameters of the stored archive the reports below look at.
CLOSED_RUN = "closed-tenants-2025"
NIGHTLY_RUN = "nightly-2025-10-01"


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog with typed times and attribute maps, one row per run, chapter and entity."""
    return catalog.normalize_catalog(parquet_source(spark, data_dir).table("archive_index"))


def catalog_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row of the closed-tenants run's tenants chapter."""
    raw = parquet_source(spark, data_dir).table("archive_index")
    return catalog.select_catalog(raw, CLOSED_RUN, "tenants").select("entity_id", "prefix", "created_at").distinct()


def catalog_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants of the nightly run archived with an entity time in 2023-01-01 .. 2024-06-30."""
    raw = parquet_source(spark, data_dir).table("archive_index")
    return (
        catalog.select_catalog(raw, NIGHTLY_RUN, "tenants", start="2023-01-01", end="2024-06-30")
        .select("entity_id", "created_at")
        .distinct()
    )


def catalog_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants of the closed-tenants run picked by id, matched as whole text."""
    raw = parquet_source(spark, data_dir).table("archive_index")
    ids = ["1", "007", "a/b", "O'B", "7", "zz-unknown"]
    return catalog.select_catalog(raw, CLOSED_RUN, "tenants", ids=ids).select("entity_id", "prefix").distinct()


def catalog_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants of the closed-tenants run archived with plan=team and reason=closed."""
    raw = parquet_source(spark, data_dir).table("archive_index")
    return (
        catalog.select_catalog(raw, CLOSED_RUN, "tenants", attributes=["plan=team", "reason=closed"])
        .select("entity_id", "prefix")
        .distinct()
    )


def restore_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, id and attribute selectors together over the closed-tenants run."""
    raw = parquet_source(spark, data_dir).table("archive_index")
    return (
        catalog.select_catalog(
            raw,
            CLOSED_RUN,
            "tenants",
            start="2019-01-01",
            end="2025-12-31",
            ids=["1", "10", "007", "a/b", "O'B"],
            attributes=["plan=team"],
        )
        .select("entity_id", "prefix", "created_at")
        .distinct()
    )


def entity_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived entity's address, built from run, chapter and encoded id."""
    return catalog.entity_prefixes(parquet_source(spark, data_dir).table("archive_index"))


def catalog_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attribute keys and values each run recorded, and for how many entities."""
    return catalog.attribute_summary(parquet_source(spark, data_dir).table("archive_index"))


def unarchived_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected tenants that no earlier run archived."""
    source, _, keys = _retention(spark, data_dir)
    return catalog.unarchived(keys["tenants"], source.table("archive_index"), "tenants").select(
        "entity_id", "created_at"
    )


def late_rows_after_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of the nightly run's tenants that arrived after the run began."""
    source = parquet_source(spark, data_dir)
    return catalog.late_rows(
        source.table("archive_index"), source.table("activity_log"), NIGHTLY_RUN, "tenants", "tenant_id", "2025-10-01"
    )


def list_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step dump files under the closed-tenants run's chapters."""
    return files.under_prefix(parquet_source(spark, data_dir).table("archive_files"), f"{CLOSED_RUN}/chapters/", ".dump")


def stored_bytes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bytes of the archive store per run and chapter."""
    return files.stored_bytes_by_run(parquet_source(spark, data_dir).table("archive_files"))


def missing_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entities lacking one of their chapter's step files."""
    source = parquet_source(spark, data_dir)
    plan = retention_plan(source.table("plan_steps"))
    expected = files.steps_frame(spark, plan, list(plan.chapters))
    return files.missing_files(source.table("archive_index"), source.table("archive_files"), expected)


def find_restore_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every archived entity, the newest run from which it can be restored completely."""
    source = parquet_source(spark, data_dir)
    plan = retention_plan(source.table("plan_steps"))
    expected = files.steps_frame(spark, plan, list(plan.chapters))
    return files.restore_points(source.table("archive_index"), source.table("archive_files"), expected)


def orphan_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in chapter folders that no catalog entity owns."""
    source = parquet_source(spark, data_dir)
    return files.orphan_files(source.table("archive_index"), source.table("archive_files"))


def _closed_tenants_selection(spark: SparkSession, data_dir: str):
    source = parquet_source(spark, data_dir)
    plan = retention_plan(source.table("plan_steps"))
    chapter = plan.chapter("tenants")
    selected = catalog.select_catalog(source.table("archive_index"), CLOSED_RUN, "tenants")
    steps = files.steps_frame(spark, plan, [chapter])
    return source, plan, chapter, selected, steps


def match_files_to_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed-tenants run's entity files paired with the tenants chapter's steps."""
    source, _, _, selected, steps = _closed_tenants_selection(spark, data_dir)
    return files.match_files_to_steps(selected, source.table("archive_files"), steps).select(
        "entity_id", "file_name", "step", "kind"
    )


def restore_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order of each selected entity's files."""
    source, _, _, selected, steps = _closed_tenants_selection(spark, data_dir)
    matched = files.match_files_to_steps(selected, source.table("archive_files"), steps)
    return files.restore_sequence(matched).select("entity_id", "file_name", "seq")


def restore_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files each selected entity would load, where, in what order, and what is missing."""
    source, plan, chapter, selected, steps = _closed_tenants_selection(spark, data_dir)
    expected = [(name, table) for name, _, table, _ in files.step_file_names(plan, chapter)]
    return files.dry_run(selected, source.table("archive_files"), steps, expected)


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity log rows that occur more than once, with their copy count."""
    log = parquet_source(spark, data_dir).table("activity_log")
    return audit.duplicate_rows(log).select("log_id", "ingested_at", "copies")


def project_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project below each selected project, with its depth."""
    source, _, keys = _retention(spark, data_dir)
    return graph.descendants(source.table("projects"), keys["projects"], "project_id", "parent_id")


def catalog_entities_missing_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tenants and projects, per run, whose entity no longer exists in the source."""
    source = parquet_source(spark, data_dir)
    raw = source.table("archive_index")
    tenants = catalog.entities_missing_from_source(raw, "tenants", source.table("tenants"), "tenant_id")
    projects = catalog.entities_missing_from_source(raw, "projects", source.table("projects"), "project_id")
    return tenants.unionByName(projects)


def archive_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per archive run: chapters, entities, entity time span, files and stored size."""
    source = parquet_source(spark, data_dir)
    return files.run_summary(source.table("archive_index"), source.table("archive_files"))
