"""Steps that own rows through other tables, dropped tables, freed storage and erasure, on small built rows."""

import pytest
from pyspark.sql import functions as F

from strongbox.operators import archive as arch
from strongbox.operators import restore
from strongbox.operators.audit import multiset_difference
from strongbox.operators.erase import erase_from_archive, erase_from_tables
from strongbox.operators.sizing import per_entity_step_sizes
from strongbox.plans.plan import Chapter, Plan, Selection, Step
from strongbox.session import fresh_dir
from strongbox.sources import fs
from strongbox.sources.store import StoreSource, VersionedTable

LINKS = "SELECT i.entity_id, o.order_id AS child_key FROM {orders} o JOIN {ids} i ON o.owner_id = i.entity_id"
PLAN = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", (
    Step("owners", "partial", 1, "owners", "owner_id"),
    Step("orders", "partial", 2, "orders", "owner_id"),
    Step("lines", "partial", 3, "lines", "order_id", owners=LINKS),
), Selection(where="closed")),))


def frames(spark):
    return {
        "owners": spark.createDataFrame([(1, True), (2, True), (3, False), (None, True)], "owner_id long, closed boolean"),
        # Order 12 is listed for two owners, and order 10 twice.
        "orders": spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 1), (12, 2), (13, 3), (14, None), (None, 1)], "order_id long, owner_id long"),
        "lines": spark.createDataFrame([(10, "a"), (10, "a"), (11, "b"), (12, "c"), (13, "d"), (14, "e"), (None, "f"), (99, None)], "order_id long, item string"),
    }


def working(spark, given, root):
    tables = {name: VersionedTable(spark, f"{root}/tables/{name}") for name in given}
    for name, rows in given.items():
        tables[name].create(rows)
    return tables


def equal(a, b):
    return multiset_difference(a, b).first().asDict() == {"n_missing": 0, "n_extra": 0}


def test_rows_owned_through_another_table_leave_and_return(spark):
    given, root = frames(spark), fresh_dir(spark, "t")
    tables = working(spark, given, root)
    result, counts = arch.archive_and_purge(PLAN, tables, StoreSource(tables), f"{root}/archive", "r", 4)
    assert counts == {"owners": (4, 2), "orders": (8, 2), "lines": (8, 4)}
    sizes = per_entity_step_sizes(PLAN, StoreSource(working(spark, given, f"{root}/again")), result.keys, per_entity=False)
    manifest = {s["step"]: (s["n_rows"], s["bytes"]) for s in result.info.steps}
    assert {r["step"]: (r["n_rows"], r["bytes"]) for r in sizes.collect()} == manifest
    for id in ("1", "2"):
        restore.restore_selected(spark, result.info, "owners", tables, id, restore.select_entities(spark, result.info, "owners", ids=[id]))
    assert all(equal(given[t], tables[t].read()) for t in given)


def test_batch_restore_of_rows_owned_through_another_table(spark):
    given, root = frames(spark), fresh_dir(spark, "t")
    tables = working(spark, given, root)
    result, _ = arch.archive_and_purge(PLAN, tables, StoreSource(tables), f"{root}/archive", "r", 4)
    restore.restore_batch(spark, result.info, tables, "all")
    assert all(equal(given[t], tables[t].read()) for t in given)


def test_a_dropped_table_can_be_created_anew_and_a_changed_one_stays(spark):
    table = VersionedTable(spark, f"{fresh_dir(spark, 't')}/items")
    table.create(spark.range(3))
    _, through = table.snapshot()
    table.append(spark.range(1))
    assert not table.drop(through) and table.read().count() == 4
    assert table.drop(table.snapshot()[1]) and not table.exists()
    table.remove_superseded()
    assert not table.exists()
    table.create(spark.createDataFrame([("x",)], "name string"))
    assert [r["name"] for r in table.read().collect()] == ["x"]


def test_freeing_storage_keeps_current_rows_and_foreign_folders(spark):
    table = VersionedTable(spark, f"{fresh_dir(spark, 't')}/items")
    table.create(spark.range(5))
    table.commit(table.replace(spark.range(2)), "base")
    table.append(spark.range(1))
    table.replace(spark.range(9))
    listed = table.remove_superseded(dry_run=True)
    assert listed and table.remove_superseded() == listed and table.remove_superseded() == []
    assert table.read().count() == 3
    spark.range(1).write.parquet(f"{table.root}/v=000099")
    assert table.superseded() == []
    with pytest.raises(PermissionError):
        fs.remove_own(spark, f"{table.root}/v=000099")


def owned_tables(spark, root):
    registry = spark.createDataFrame([(1, "t_one"), (2, "t_one"), (3, "t_three"), (1, "gone"), (1, None)], "owner_id long, table_name string")
    plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", (Step("whole", "table", 1, "registry", "owner_id"),), Selection(where="closed")),))
    source = StoreSource(working(spark, {"owners": frames(spark)["owners"], "registry": registry}, f"{root}/source"))
    return plan, source, working(spark, {"t_one": spark.range(4), "t_three": spark.range(2)}, root)


def test_owned_tables_are_dropped_after_the_archive_and_restored_with_an_owner(spark):
    root = fresh_dir(spark, "t")
    plan, source, owned = owned_tables(spark, root)
    result, _ = arch.archive_and_purge(plan, {}, source, f"{root}/archive", "r", 4, owned=owned)
    assert (owned["t_one"].exists(), owned["t_three"].exists()) == (False, True)
    selected = restore.select_entities(spark, result.info, "owners", ids=["2"])
    report = restore.restore_selected(spark, result.info, "owners", {}, "r", selected, owned)
    assert [tuple(r) for r in report.collect()] == [("table", "t_one", "2", 4)]
    assert equal(owned["t_one"].read(), spark.range(4))


def test_a_damaged_copy_of_an_owned_table_drops_nothing(spark, monkeypatch):
    root = fresh_dir(spark, "t")
    plan, source, owned = owned_tables(spark, root)
    copy = arch.copy_whole_tables

    def damaged(spark, source, names, target):
        done = copy(spark, source, names, target)
        spark.range(1).write.mode("append").parquet(f"{target}/t_one")
        return done

    monkeypatch.setattr(arch, "copy_whole_tables", damaged)
    with pytest.raises(arch.VerificationFailed):
        arch.archive_and_purge(plan, {}, source, f"{root}/archive", "r", 4, owned=owned)
    assert owned["t_one"].exists()


def test_a_recreated_table_of_another_schema_stops_the_restore(spark):
    root = fresh_dir(spark, "t")
    plan, source, owned = owned_tables(spark, root)
    result, _ = arch.archive_and_purge(plan, {}, source, f"{root}/archive", "r", 4, owned=owned)
    owned["t_one"].create(spark.createDataFrame([("x",)], "name string"))
    with pytest.raises(ValueError):
        restore.recreate_tables(spark, result.info, owned)
    assert owned["t_one"].read().count() == 1


def test_erased_rows_are_in_no_file_and_others_can_be_restored(spark):
    root = fresh_dir(spark, "t")
    given = {t: frame for t, frame in frames(spark).items() if t != "lines"}
    plan = Plan("t", (Chapter("owners", "ns", "owners", "owner_id", PLAN.chapters[0].steps[:2], Selection(where="closed")),))
    tables = working(spark, given, root)
    info = arch.archive(plan, StoreSource(tables), f"{root}/archive", "r", arch.PER_ENTITY, 4).info
    erased = spark.createDataFrame([(1,), (3,)], "entity_id long")
    entries = spark.createDataFrame([("owners", "1"), ("owners", "3")], "chapter string, id string")
    info, others = erase_from_archive(spark, info, "owner_id", erased, entries)
    assert others == [] and erase_from_tables(tables, "owner_id", erased) == {"owners": (4, 2), "orders": (8, 3)}

    files = [f for f in fs.files_below(spark, root) if f.endswith(".parquet")]
    for file in files:
        rows = spark.read.parquet(file)
        for column in {"owner_id", "entity_id", "id"} & set(rows.columns):
            assert rows.where(F.col(column).cast("string").isin("1", "3")).isEmpty(), file
    assert {s["step"]: s["n_rows"] for s in info.steps} == {"owners": 1, "orders": 2}
    assert [r["id"] for r in arch.read_catalog(spark, info).collect()] == ["2"]
    report = restore.restore_selected(spark, info, "owners", tables, "back", restore.select_entities(spark, info, "owners"))
    assert {r["table_name"]: r["n_rows"] for r in report.collect()} == {"owners": 1, "orders": 2}
