"""Physical plans: no Python in the data path, filters at the scan, pruning on restore."""

import datetime

import pytest
from pyspark.sql import functions as F

from strongbox.operators import archive as arch
from strongbox.operators import restore
from strongbox.operators.entities import resolve_window
from strongbox.queries import catalog, inspect
from strongbox.session import fresh_dir
from strongbox.sources.tables import FrameSource
from strongbox.plans.plan import Chapter, Plan, Selection, Step

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

READ_ONLY = [
    inspect.orders_quarter_slice, inspect.inspection_report, inspect.per_entity_slice_sizes,
    inspect.largest_entities, inspect.database_sizes, inspect.slice_per_entity, inspect.pretty_size,
    catalog.normalize_catalog, catalog.restore_dry_run, catalog.orphan_archive_files, catalog.catalog_by_attributes,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_selection_filters_reach_the_scan(spark, sf001):
    text = inspect.slice_by_keys(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,closed)" in text
    assert "GreaterThanOrEqual(closed_at" in text


@pytest.mark.parametrize("query", [inspect.slice_size, inspect.shared_slice_size, inspect.inspection_report], ids=lambda q: q.__name__)
def test_size_reports_shuffle_keys_and_figures_only(spark, sf001, query):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan()
        text = plan.toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = text.splitlines()
    shuffled = [lines[i + 1].rsplit("output=", 1)[-1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffled and not any(column in line for line in shuffled for column in ("payload#", "billing#", "settings#"))


def test_selective_restore_prunes_buckets(spark):
    owners = spark.createDataFrame([(i, "closed") for i in range(40)], "owner_id long, status string")
    items = spark.createDataFrame([(i, i % 40) for i in range(400)], "item_id long, owner_id long")
    plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", (Step("items", "partial", 1, "items", "owner_id"),),
                              Selection(where="status = 'closed'")),))
    result = arch.archive(plan, FrameSource({"owners": owners, "items": items}), fresh_dir(spark, "t"), "r", arch.PER_ENTITY, 8)
    picked = restore.select_entities(spark, result.info, "owners", ids=["3"])
    wanted = picked.select(F.col("id").alias("__sid"), F.col("entity_bucket").alias("__sb"))
    stored = arch.read_slices(spark, result.info, "items").where(F.col("chapter") == "owners")
    rows = stored.join(wanted, (F.col("entity_id") == F.col("__sid")) & (F.col("entity_bucket") == F.col("__sb")), "left_semi")
    text = plan_text(rows)
    assert "dynamicpruning" in text.lower()
    assert rows.count() == 10


def test_window_with_start_only_ends_now():
    now = datetime.datetime(2026, 7, 1, 12, 0, tzinfo=datetime.timezone.utc)
    assert resolve_window("2026-01-01", None, now) == ("2026-01-01 00:00:00", "2026-07-01 12:00:00")
    assert resolve_window(None, None, now) == (None, None)


def test_hot_entity_is_written_by_several_tasks(spark):
    import glob

    # one owner holds 90% of the rows
    owners = spark.createDataFrame([(i, "closed") for i in range(8)], "owner_id long, status string")
    items = spark.range(60000).select(
        F.col("id").alias("item_id"), F.when(F.col("id") < 54000, 0).otherwise(F.col("id") % 8).alias("owner_id")
    )
    plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", (Step("items", "partial", 1, "items", "owner_id"),),
                              Selection(where="status = 'closed'")),))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    try:
        result = arch.archive(plan, FrameSource({"owners": owners, "items": items}), fresh_dir(spark, "t"), "r", arch.PER_ENTITY, 4)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    hot_bucket = result.info.slice_path("items")
    counts = {}
    for f in glob.glob(f"{hot_bucket.replace('file:', '')}/chapter=owners/step=items/entity_bucket=*/*.parquet"):
        counts[f.split("entity_bucket=")[1].split("/")[0]] = counts.get(f.split("entity_bucket=")[1].split("/")[0], 0) + 1
    assert max(counts.values()) > 1
    assert arch.read_slices(spark, result.info, "items").count() == 60000


def test_spark_jobs_do_not_grow_with_entities(spark):
    def jobs_for(n_entities: int) -> int:
        owners = spark.createDataFrame([(i, "closed") for i in range(n_entities)], "owner_id long, status string")
        items = spark.range(n_entities * 5).select(F.col("id").alias("item_id"), (F.col("id") % n_entities).alias("owner_id"))
        plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", (Step("items", "partial", 1, "items", "owner_id"),),
                                  Selection(where="status = 'closed'")),), hooks=(Step("self", "hook", 1, "owners", None),))
        group = f"count-{n_entities}"
        spark.sparkContext.setJobGroup(group, "counting jobs")
        try:
            arch.archive(plan, FrameSource({"owners": owners, "items": items}), fresh_dir(spark, "t"), "r", arch.PER_ENTITY, 4)
        finally:
            spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(5) == jobs_for(300)
