"""Archives checked against what they recorded, and appends to catalog tables that were stopped."""

import uuid

import pytest
from pyspark.sql import functions as F

from strongbox.operators import archive, restore
from strongbox.operators.audit import digest_sums
from strongbox.plans.plan import Chapter, Plan, Step
from strongbox.session import fresh_dir
from strongbox.sources import fs
from strongbox.sources.catalog_table import CatalogTable
from strongbox.sources.store import VersionedTable
from strongbox.sources.tables import FrameSource

SCHEMA = "owner long, note string, parts array<string>"


@pytest.fixture
def source(spark):
    rows = [(i % 20, f"n{i}", ["a"]) for i in range(300)] + [(3, None, []), (3, "", None), (3, "", None)]
    return FrameSource({"notes": spark.createDataFrame(rows, SCHEMA), "owners": spark.range(20).toDF("owner")})


PLAN = Plan("book", (Chapter("owners", "app", "owners", "owner", (Step("notes", "partial", 1, "notes", "owner"),)),))


def digest(frame):
    return tuple(frame.agg(*digest_sums(frame.schema)).first())


def test_digests_see_every_change_but_not_the_order(spark, source):
    notes = source.table("notes")
    assert digest(notes) == digest(notes.repartition(5).orderBy("note"))
    changed = [
        notes.union(notes.limit(1)), notes.limit(302), notes.fillna({"note": ""}),
        notes.withColumn("parts", F.coalesce("parts", F.array().cast("array<string>"))),
    ]
    assert len({digest(f) for f in [notes, *changed]}) == 5


@pytest.mark.parametrize("layout", [archive.BATCH, archive.PER_ENTITY])
def test_a_damaged_run_is_not_restored(spark, source, layout):
    root = fresh_dir(spark, "proof")
    info = archive.archive(PLAN, source, f"{root}/archive", "run", layout, buckets=4).info
    assert [r["status"] for r in archive.check_slices(spark, info).collect()] == ["intact"]
    folder = f"{info.slice_path('notes')}/chapter=owners/step=notes"
    if layout == archive.PER_ENTITY:
        folder += "/" + next(n for n in fs.list_dirs(spark, folder) if fs.files_below(spark, f"{folder}/{n}"))
    spark.read.parquet(folder).limit(1).write.parquet(f"{root}/again")
    spark.read.parquet(f"{root}/again").write.mode("append").parquet(folder)
    target = VersionedTable(spark, f"{root}/notes")
    target.create(source.table("notes").limit(0))
    with pytest.raises(archive.DamagedArchive):
        restore.restore_batch(spark, info, {"notes": target}, "r")
    assert target.read().count() == 0
    if layout == archive.PER_ENTITY:
        catalog = archive.read_catalog(spark, info)
        damaged = int(folder.rsplit("=", 1)[1])
        with pytest.raises(archive.DamagedArchive):
            restore.restore_selected(spark, info, "owners", {"notes": target}, "s", catalog.where(F.col("entity_bucket") == damaged))
        others = catalog.where(F.col("entity_bucket") != damaged)
        assert restore.restore_selected(spark, info, "owners", {"notes": target}, "s", others).count() == others.count()


def test_a_stopped_append_to_a_catalog_table_is_finished_once(spark, source, monkeypatch):
    root, name = fresh_dir(spark, "catalog-table"), f"notes_{uuid.uuid4().hex[:8]}"
    notes = source.table("notes")
    notes.limit(5).write.option("path", f"{root}/notes").saveAsTable(name)
    table, moved = CatalogTable(spark, name, f"{root}/log"), []
    real = fs.move

    def stop_after_two(session, old, new):
        if len(moved) == 2:
            raise KeyboardInterrupt
        moved.append(new)
        real(session, old, new)

    monkeypatch.setattr(fs, "move", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        table.append(notes.repartition(6), "once")
    monkeypatch.setattr(fs, "move", real)
    notes.limit(7).write.insertInto(name)
    assert table.append_counted(notes, "once") == 303
    assert table.append_counted(notes, "once") == 0
    assert table.read().count() == 5 + 7 + 303
    with pytest.raises(ValueError):
        table.append(notes.drop("parts"), "other")
    spark.sql(f"DROP TABLE {name}")
