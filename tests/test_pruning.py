"""Rows that cannot match are left out early: ahead of shuffles, and in the files of an archive."""

import glob

import pytest
from pyspark.sql import functions as F

from strongbox.operators import archive as arch
from strongbox.operators import restore, slicing
from strongbox.operators.keyfilter import may_match
from strongbox.plans.plan import Chapter, Plan, Selection, Step
from strongbox.session import fresh_dir
from strongbox.sources.store import VersionedTable
from strongbox.sources.tables import FrameSource


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("kind", ["bigint", "int", "string", "date"])
def test_map_keeps_all_matches_and_few_other_rows(spark, no_broadcasts, kind):
    value = F.date_add(F.lit("1970-01-01").cast("date"), F.col("id").cast("int")) if kind == "date" else F.col("id").cast(kind)
    rows = spark.range(-20_000, 20_000).select("id", value.alias("v"))
    keys = rows.where("id % 40 = 0").select("v")
    kept = rows.where(may_match(keys, F.col("v")))
    assert kept.where("id % 40 = 0").count() == 1000
    assert kept.count() < 1000 + 39_000 / 10
    assert rows.where(may_match(keys.limit(0), F.col("v"))).count() == 0


def sliced(spark, chapters):
    log = spark.range(20_000).selectExpr("id", "if(id % 7 = 0, null, id % 5000) as owner", "id % 3000 as project", "repeat('x', 20) as payload")
    sets = [spark.range(start, start + 40).select(F.col("id").alias("entity_id")) for start in (100, 2000)]
    targets = [("owners", "owner", sets[0]), ("projects", "project", sets[1])][:chapters]
    return slicing.slice_for_chapters(log, targets)


@pytest.mark.parametrize("chapters", [1, 2])
def test_only_rows_that_may_match_are_shuffled(spark, no_broadcasts, chapters):
    found = sliced(spark, chapters)
    filtered = sorted(map(tuple, found.collect()))
    steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("Exchange hashpartitioning" in s and "getbit" in steps[i + 1] + steps[i + 2] for i, s in enumerate(steps[:-2]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    plain = sliced(spark, chapters)
    assert "getbit" not in plain._jdf.queryExecution().executedPlan().toString()
    assert filtered == sorted(map(tuple, plain.collect())) and filtered


def test_restoring_few_entities_skips_files_of_others(spark):
    owners = spark.range(2000).select(F.col("id").alias("owner_id"), F.lit("closed").alias("status"))
    items = spark.range(40_000).select(F.col("id").alias("item_id"), (F.col("id") % 2000).alias("owner_id"))
    steps = (Step("items", "partial", 1, "items", "owner_id"),)
    plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", steps, Selection(where="status = 'closed'")),))
    info = arch.archive(plan, FrameSource({"owners": owners, "items": items}), fresh_dir(spark, "t"), "r", arch.PER_ENTITY, 2).info
    files = glob.glob(f"{info.slice_path('items').replace('file:', '')}/**/*.parquet", recursive=True)
    assert files

    ids = [str(i) for i in range(0, 120, 10)]
    stored = arch.read_slices(spark, info, "items").where(restore.any_of(ids))
    pushed = stored._jdf.queryExecution().executedPlan().toString().split("PushedFilters:")[1].split("ReadSchema")[0]
    assert "In(entity_id" in pushed
    for few in (ids, [str(i) for i in range(restore.PUSHED_IDS + 1)]):
        target = VersionedTable(spark, f"{fresh_dir(spark, 'items')}/items")
        target.create(items.limit(0))
        report = restore.restore_selected(spark, info, "owners", {"items": target}, "again", restore.select_entities(spark, info, "owners", ids=few))
        assert {r["entity_id"]: r["n_rows"] for r in report.collect()} == {i: 20 for i in few}
        assert target.read().count() == 20 * len(few)
