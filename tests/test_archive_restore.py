"""Archive runs, purges and restores on small tables built here, including failures."""

import uuid

import pytest
from pyspark.sql import functions as F

from strongbox.operators import archive as arch
from strongbox.operators import restore
from strongbox.operators.audit import SchemaMismatch, multiset_difference
from strongbox.plans.plan import Chapter, Plan, Selection, Step
from strongbox.session import fresh_dir
from strongbox.sources.store import StoreSource, TableExists, VersionedTable
from strongbox.sources.tables import FrameSource

OWNERS = [(1, "closed"), (10, "closed"), (2, "open"), (3, "closed")]
ITEMS = [(100, 1, "x"), (100, 1, "x"), (101, 10, None), (102, 2, "y"), (103, None, "z"), (104, 3, "")]


def make(spark):
    owners = spark.createDataFrame(OWNERS, "owner_id long, status string")
    items = spark.createDataFrame(ITEMS, "item_id long, owner_id long, note string")
    plan = Plan(
        book="t",
        chapters=(
            Chapter("owners", "ns", "owners", "owner_id", (Step("items", "partial", 1, "items", "owner_id"),),
                    Selection(where="status = 'closed'")),
        ),
        hooks=(Step("owner_rows", "hook", 1, "owners", None),),
    )
    return owners, items, plan


def test_versioned_table_append_is_positional_checked_and_idempotent(spark):
    root = fresh_dir(spark, "t")
    t = VersionedTable(spark, f"{root}/items")
    _, items, _ = make(spark)
    t.create(items)
    with pytest.raises(TableExists):
        t.create(items)
    t.append(items.limit(1), label="r1")
    t.append(items.limit(1), label="r1")
    assert t.read().count() == len(ITEMS) + 1
    swapped = items.select("owner_id", "item_id", "note")
    with pytest.raises(SchemaMismatch):
        t.append(swapped, label="r2")
    assert t.read().count() == len(ITEMS) + 1
    t.write(items)  # written but never committed: invisible
    assert t.read().count() == len(ITEMS) + 1


def test_archive_purge_restore_round_trip(spark):
    owners, items, plan = make(spark)
    root = fresh_dir(spark, "t")
    tables = {"items": VersionedTable(spark, f"{root}/items"), "owners": VersionedTable(spark, f"{root}/owners")}
    tables["items"].create(items)
    tables["owners"].create(owners)
    source = StoreSource(tables)
    result, counts = arch.archive_and_purge(plan, tables, source, f"{root}/archive", "run1", buckets=4)
    assert counts == {"items": (6, 2), "owners": (4, 1)}
    assert sorted(r["item_id"] for r in tables["items"].read().collect()) == [102, 103]
    with pytest.raises(arch.RunExists):
        arch.archive(plan, source, f"{root}/archive", "run1")
    selected = restore.select_entities(spark, result.info, "owners", ids=["1", "01", "zz"])
    restore.restore_selected(spark, result.info, "owners", tables, "r1", selected)
    assert sorted(r["item_id"] for r in tables["items"].read().collect()) == [100, 100, 102, 103]
    everyone = restore.select_entities(spark, result.info, "owners")
    restore.restore_selected(spark, result.info, "owners", tables, "r2", everyone.where(F.col("id") != "1"))
    assert multiset_difference(items, tables["items"].read()).first().asDict() == {"n_missing": 0, "n_extra": 0}
    assert multiset_difference(owners, tables["owners"].read()).first().asDict() == {"n_missing": 0, "n_extra": 0}


def test_failed_verification_removes_nothing(spark, monkeypatch):
    owners, items, plan = make(spark)
    root = fresh_dir(spark, "t")
    tables = {"items": VersionedTable(spark, f"{root}/items"), "owners": VersionedTable(spark, f"{root}/owners")}
    tables["items"].create(items)
    tables["owners"].create(owners)

    def broken(*args, **kwargs):
        raise arch.VerificationFailed("made-up difference for the test")

    monkeypatch.setattr(arch, "verify_run", broken)
    with pytest.raises(arch.VerificationFailed):
        arch.archive_and_purge(plan, tables, StoreSource(tables), f"{root}/archive", "run1", buckets=4)
    assert tables["items"].read().count() == len(ITEMS)
    assert not arch.run_exists(spark, f"{root}/archive", "run1")


def working(spark):
    owners, items, plan = make(spark)
    root = fresh_dir(spark, "t")
    tables = {"items": VersionedTable(spark, f"{root}/items"), "owners": VersionedTable(spark, f"{root}/owners")}
    tables["items"].create(items)
    tables["owners"].create(owners)
    return plan, tables, f"{root}/archive", items


def test_rows_appended_during_a_purge_stay(spark):
    plan, tables, root, items = working(spark)

    def append(_):
        tables["items"].append(items)

    _, counts = arch.archive_and_purge(plan, tables, StoreSource(tables), root, "run1", buckets=4, after_slices=append)
    assert counts["items"] == (6, 2)
    assert sorted(r["item_id"] for r in tables["items"].read().collect()) == sorted([102, 103] + [r["item_id"] for r in items.collect()])


def test_damaged_archive_is_noticed_and_nothing_removed(spark):
    plan, tables, root, _ = working(spark)

    def damage(attempt_dir):
        slices = spark.read.parquet(f"{attempt_dir}/slices/items")
        slices.limit(1).write.mode("append").partitionBy("chapter", "step", "entity_bucket").parquet(f"{attempt_dir}/slices/items")

    with pytest.raises(arch.VerificationFailed):
        arch.archive_and_purge(plan, tables, StoreSource(tables), root, "run1", buckets=4, after_slices=damage)
    assert tables["items"].read().count() == len(ITEMS)


def test_purge_stopped_after_its_manifest_is_finished_by_a_rerun(spark, monkeypatch):
    plan, tables, root, items = working(spark)
    commit = VersionedTable.commit

    def stop(self, path, kind, label=None, through=None):
        if label and self.root.endswith("owners"):
            raise RuntimeError("stopped")
        return commit(self, path, kind, label, through)

    monkeypatch.setattr(VersionedTable, "commit", stop)
    with pytest.raises(RuntimeError):
        arch.archive_and_purge(plan, tables, StoreSource(tables), root, "run1", buckets=4)
    monkeypatch.undo()
    tables["owners"].append(tables["owners"].read().limit(1))
    _, counts = arch.archive_and_purge(plan, tables, StoreSource(tables), root, "run1", buckets=4)
    assert counts == {"items": (6, 2), "owners": (4, 1)}
    assert (tables["items"].read().count(), tables["owners"].read().count()) == (2, 2)
    with pytest.raises(arch.RunExists):
        arch.archive_and_purge(plan, tables, StoreSource(tables), root, "run1", buckets=4)


def test_stopped_table_creation_can_be_tried_again(spark, monkeypatch):
    _, items, _ = make(spark)
    table = VersionedTable(spark, f"{fresh_dir(spark, 't')}/items")
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", lambda self, df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.create(items)
    assert not table.exists()
    table.create(items)
    assert table.read().count() == len(ITEMS)


def test_stopped_run_is_invisible_and_rerun_is_clean(spark):
    owners, items, plan = make(spark)
    source = FrameSource({"owners": owners, "items": items})
    root = fresh_dir(spark, "t")

    def stop(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        arch.archive(plan, source, root, "r", arch.PER_ENTITY, 4, after_slices=stop)
    assert not arch.run_exists(spark, root, "r")
    result = arch.archive(plan, source, root, "r", arch.PER_ENTITY, 4)
    stored = arch.read_slices(spark, result.info, "items")
    assert stored.count() == 4
    assert arch.read_catalog(spark, result.info).count() == 3


def test_batch_restore_resumes_without_doubling(spark):
    owners, items, plan = make(spark)
    root = fresh_dir(spark, "t")
    tables = {"items": VersionedTable(spark, f"{root}/items"), "owners": VersionedTable(spark, f"{root}/owners")}
    tables["items"].create(items)
    tables["owners"].create(owners)
    result = arch.archive(plan, StoreSource(tables), f"{root}/archive", "b", arch.BATCH)
    for t, path in arch.purge_remainders(plan, tables, result.keys).items():
        tables[t].commit(path, "base", label="purge")
    rid = uuid.uuid4().hex
    restore.restore_batch(spark, result.info, tables, rid, only=["owners"])
    restore.restore_batch(spark, result.info, tables, rid)
    restore.restore_batch(spark, result.info, tables, rid)
    assert multiset_difference(items, tables["items"].read()).first().asDict() == {"n_missing": 0, "n_extra": 0}
    assert multiset_difference(owners, tables["owners"].read()).first().asDict() == {"n_missing": 0, "n_extra": 0}


def test_csv_round_trip_keeps_null_apart_from_empty(spark):
    from strongbox.sources.exports import export_csv, read_csv

    # made-up text values for the test
    rows = [(1, None), (2, ""), (3, " lead and trail "), (4, 'quote " and , comma'), (5, "two\nlines"), (6, "back\\slash"), (7, "zürich ✓")]
    df = spark.createDataFrame(rows, "id long, s string")
    path = fresh_dir(spark, "csv")
    export_csv(df, path)
    got = {int(r["id"]): r["s"] for r in read_csv(spark, path).collect()}
    assert got == dict(rows)


def test_owned_tables_are_copied_once_and_recreated(spark):
    owners = spark.createDataFrame([(1, "closed"), (2, "closed"), (3, "open")], "owner_id long, status string")
    registry = spark.createDataFrame(
        [(1, "t_shared"), (2, "t_shared"), (2, "t_two"), (2, None), (3, "t_three"), (1, "t_gone")],
        "owner_id long, table_name string",
    )
    shared = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    two = spark.createDataFrame([(5, [1, 2])], "k long, xs array<int>")
    three = spark.createDataFrame([(9,)], "k long")
    source = FrameSource({"owners": owners, "registry": registry, "t_shared": shared, "t_two": two, "t_three": three})
    plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", (Step("owned", "table", 1, "registry", "owner_id"),),
                              Selection(where="status = 'closed'")),))
    root = fresh_dir(spark, "t")
    result = arch.archive(plan, source, f"{root}/archive", "r", arch.BATCH,
                          existing=spark.createDataFrame([("t_shared",), ("t_two",), ("t_three",)], "table_name string"))
    copied = {s["source_table"]: s["n_rows"] for s in result.info.steps if s.get("kind") == "table"}
    assert copied == {"t_shared": 3, "t_two": 1}
    owners_of = {r["table_name"]: r["n"] for r in result.owned.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    assert owners_of == {"t_shared": 2, "t_two": 1, "t_gone": 1}
    restore.restore_batch(spark, result.info, {}, "r1", tables_root=f"{root}/owned")
    for name, df in (("t_shared", shared), ("t_two", two)):
        back = VersionedTable(spark, f"{root}/owned/{name}").read()
        assert back.schema == df.schema
        assert multiset_difference(df, back).first().asDict() == {"n_missing": 0, "n_extra": 0}
    assert not VersionedTable(spark, f"{root}/owned/t_three").exists()


def test_owned_tables_across_two_chapters_are_recorded_per_owner_chapter(spark):
    owners = spark.createDataFrame([(1, "closed"), (2, "closed")], "owner_id long, status string")
    groups = spark.createDataFrame([(7, "closed")], "group_id long, status string")
    registry = spark.createDataFrame([(1, None, "t_a"), (None, 7, "t_a"), (None, 7, "t_b"), (2, None, "t_c")],
                                     "owner_id long, group_id long, table_name string")
    frames = {"owners": owners, "groups": groups, "registry": registry}
    for name in ("t_a", "t_b", "t_c"):
        frames[name] = spark.createDataFrame([(1,)], "k long")
    closed = Selection(where="status = 'closed'")
    plan = Plan("t", (
        Chapter("owners", "ns", "owners", "owner_id", (Step("owned", "table", 1, "registry", "owner_id"),), closed),
        Chapter("groups", "ns", "groups", "group_id", (Step("owned", "table", 1, "registry", "group_id"),), closed),
    ))
    result = arch.archive(plan, FrameSource(frames), fresh_dir(spark, "t"), "r", arch.BATCH,
                          existing=spark.createDataFrame([("t_a",), ("t_b",)], "table_name string"))
    rows = sorted((s["chapter"], s["source_table"]) for s in result.info.steps if s.get("kind") == "table")
    assert rows == [("groups", "t_a"), ("groups", "t_b"), ("owners", "t_a")]
    sizes = {r["table_name"]: r["n_rows"] for r in arch.archived_table_sizes(spark, result.info).collect()}
    assert sizes == {"t_a": 1, "t_b": 1}


@pytest.mark.parametrize("emptied", [("tenants",), ("tenants", "projects")], ids="-".join)
def test_jobs_run_when_chapters_select_no_entity(spark, sf001, emptied):
    from strongbox.queries import jobs

    root = fresh_dir(spark, "no-entities")
    for name in ("plan_steps", "tenants", "projects", "invoices", "activity_log", "table_registry", "table_directory"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0) if name in emptied else rows).write.parquet(f"{root}/{name}.parquet")
    hooks = {r["chapter"]: r["n_rows"] for r in jobs.archive_shared_steps(spark, root).collect()}
    assert hooks["tenants"] == 0 and (hooks["projects"] > 0) == ("projects" not in emptied)
    assert jobs.archive_entity_tables(spark, root).count() == 0
    assert {r["ok"] for r in jobs.verify_archive_roundtrip(spark, root).collect()} == {True}
    assert {r["ok"] for r in jobs.purge_remainder_check(spark, root).collect()} == {True}
    assert jobs.restore_batch(spark, root).count() == 3
    assert jobs.streaming_archive_log(spark, root).count() == 0
    jobs.restore_shared_rows_once(spark, root).collect()


def test_another_selection_under_the_same_restore_id_is_appended(spark):
    plan, tables, root, items = working(spark)
    result, _ = arch.archive_and_purge(plan, tables, StoreSource(tables), root, "run1", buckets=4)
    for ids in (["1"], ["1"], ["10", "3"]):
        restore.restore_selected(spark, result.info, "owners", tables, "same", restore.select_entities(spark, result.info, "owners", ids=ids))
    assert multiset_difference(items, tables["items"].read()).first().asDict() == {"n_missing": 0, "n_extra": 0}
