"""Properties over generated tables: slicing, purging and restoring keep every row."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strongbox.operators import archive as arch
from strongbox.operators import restore, slicing
from strongbox.operators.audit import multiset_difference
from strongbox.plans.plan import Chapter, Plan, Selection, Step
from strongbox.session import fresh_dir
from strongbox.sources.store import StoreSource, VersionedTable

owner_ids = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "O'B", "x,y", "line\nbreak", "ü"]))
item_rows = st.lists(st.tuples(st.integers(0, 20), owner_ids, texts), min_size=0, max_size=25)
selected = st.sets(st.integers(0, 6), max_size=7)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def same(a, b) -> bool:
    return multiset_difference(a, b).first().asDict() == {"n_missing": 0, "n_extra": 0}


@SETTINGS
@given(rows=item_rows, keys=selected)
def test_slice_plus_remainder_is_the_source(spark, rows, keys):
    df = spark.createDataFrame(rows, "item_id long, owner_id long, note string")
    k = spark.createDataFrame([(i,) for i in keys], "entity_id long")
    assert same(df, slicing.slice_by_keys(df, "owner_id", k).unionAll(slicing.purge_by_keys(df, "owner_id", k)))


@SETTINGS
@given(rows=item_rows, keys=selected, subset=selected)
def test_archive_purge_restore_reproduces_the_source(spark, rows, keys, subset):
    owners = spark.createDataFrame([(i, "closed" if i in keys else "open") for i in range(7)], "owner_id long, status string")
    items = spark.createDataFrame(rows, "item_id long, owner_id long, note string")
    plan = Plan("p", (Chapter("owners", "ns", "owners", "owner_id", (Step("items", "partial", 1, "items", "owner_id"),),
                              Selection(where="status = 'closed'")),))
    root = fresh_dir(spark, "prop")
    tables = {"items": VersionedTable(spark, f"{root}/items"), "owners": VersionedTable(spark, f"{root}/owners")}
    tables["items"].create(items)
    tables["owners"].create(owners)
    result, _ = arch.archive_and_purge(plan, tables, StoreSource(tables), f"{root}/archive", "run", buckets=3)
    chosen = sorted(subset & keys)
    picked = restore.select_entities(spark, result.info, "owners", ids=[str(i) for i in chosen])
    restore.restore_selected(spark, result.info, "owners", tables, uuid.uuid4().hex, picked)
    k = spark.createDataFrame([(i,) for i in chosen], "entity_id long")
    expected = slicing.purge_by_keys(items, "owner_id", spark.createDataFrame([(i,) for i in keys], "entity_id long"))
    assert same(expected.unionAll(slicing.slice_by_keys(items, "owner_id", k)), tables["items"].read())
    rest = restore.select_entities(spark, result.info, "owners", ids=[str(i) for i in sorted(keys - set(chosen))])
    restore.restore_selected(spark, result.info, "owners", tables, uuid.uuid4().hex, rest)
    assert same(items, tables["items"].read())
    assert same(owners, tables["owners"].read())
