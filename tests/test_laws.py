"""Laws of slicing, purging, graph walks and dump parsing, checked against brute force on small built rows."""

import collections
import datetime

from pyspark.sql import functions as F

from strongbox.operators import graph, slicing
from strongbox.operators.audit import duplicate_rows, multiset_difference
from strongbox.sources import sqldump

ROWS = [
    (1, 10, "a"), (1, 10, "a"), (2, 10, None), (3, None, "c"), (4, 20, "d"),
    (5, 30, ""), (5, 30, ""), (6, 30, "f"), (7, None, None),
]


def table(spark):
    return spark.createDataFrame(ROWS, "id long, owner long, note string")


def keys(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "entity_id long")


def test_slice_and_remainder_make_the_source(spark):
    df = table(spark)
    k = keys(spark, [10, 30, 30, None, 99])
    part = slicing.slice_by_keys(df, "owner", k)
    rest = slicing.purge_by_keys(df, "owner", k)
    assert sorted(part.collect()) == sorted(r for r in df.collect() if r["owner"] in (10, 30))
    assert multiset_difference(df, part.unionAll(rest)).first().asDict() == {"n_missing": 0, "n_extra": 0}


def test_slice_per_entity_tags_each_owner(spark):
    df = table(spark)
    tagged = slicing.slice_per_entity(df, "owner", keys(spark, [10, 20]))
    got = collections.Counter((r["entity_id"], r["id"]) for r in tagged.collect())
    assert got == collections.Counter({("10", 1): 2, ("10", 2): 1, ("20", 4): 1})


def test_slice_for_chapters_reads_once_and_keeps_both_owners(spark):
    df = table(spark)
    out = slicing.slice_for_chapters(df, [("by_owner", "owner", keys(spark, [30])), ("by_id", "id", keys(spark, [5, 7]))])
    got = collections.Counter((r["chapter"], r["entity_id"], r["id"]) for r in out.collect())
    assert got == collections.Counter({("by_owner", 30, 5): 2, ("by_owner", 30, 6): 1, ("by_id", 5, 5): 2, ("by_id", 7, 7): 1})


def test_multiset_difference_counts_multiplicity(spark):
    a = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "k long, v string")
    b = spark.createDataFrame([(1, None), (1, None), (3, "y")], "k long, v string")
    assert multiset_difference(a, b).first().asDict() == {"n_missing": 2, "n_extra": 1}


def test_duplicate_rows_treat_nulls_as_equal(spark):
    got = {tuple(r[:3]): r["copies"] for r in duplicate_rows(table(spark)).collect()}
    assert got == {(1, 10, "a"): 2, (5, 30, ""): 2}


def brute_descendants(edges, roots):
    children = collections.defaultdict(set)
    for child, parent in edges:
        if parent is not None:
            children[parent].add(child)
    nodes = {c for c, _ in edges}
    out = {}
    for r in roots:
        if r not in nodes:
            continue
        depth = {r: 0}
        frontier = [r]
        d = 0
        while frontier:
            d += 1
            nxt = []
            for n in frontier:
                for c in children[n]:
                    if c not in depth:
                        depth[c] = d
                        nxt.append(c)
            frontier = nxt
        for n, dd in depth.items():
            out[(r, n)] = dd
    return out


def test_descendants_match_breadth_first_search(spark):
    # a forest with a self-loop (9), a two-cycle (10, 11), a dangling parent (12 -> 99) and a shared subtree
    edges = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 5), (7, 3), (8, 7), (9, 9), (10, 11), (11, 10), (12, 99), (13, 12)]
    nodes = spark.createDataFrame(edges, "project_id long, parent_id long")
    roots = [1, 2, 9, 10, 12, 42]
    got = graph.descendants(nodes, spark.createDataFrame([(r,) for r in roots], "entity_id long"), "project_id", "parent_id")
    assert {(r["root_id"], r["project_id"]): r["depth"] for r in got.collect()} == brute_descendants(edges, roots)


def python_statements(lines):
    """Sequential reference splitter over one file's lines."""
    out, buf, start, in_quote = [], [], None, False
    for no, text in lines:
        if not buf and (text.startswith("--") or text.startswith("\\") or text.strip() == ""):
            continue
        if not buf:
            start = no
        buf.append(text)
        in_quote ^= text.count("'") % 2 == 1
        if not in_quote and text.rstrip().endswith(";"):
            out.append((start, "\n".join(buf)))
            buf, in_quote = [], False
    return out


def test_dump_statements_match_sequential_split(spark):
    # made-up dump lines for the test
    text = [
        "-- a comment with a quote ' in it",
        "SET client_encoding = 'UTF8';",
        "",
        "DROP DATABASE IF EXISTS ws;",
        "\\connect ws",
        "INSERT INTO public.m (member_id, project_id, user_ref, role, joined_at, note) VALUES (1, 2, 'u1', 'owner', '2024-01-02 03:04:05', 'it''s fine');  ",
        "INSERT INTO public.m (member_id, project_id, user_ref, role, joined_at, note) VALUES (2, 3, 'u2', 'viewer', '2024-01-02 03:04:05', 'line one",
        "",
        "-- not a comment; still the note",
        "line four; ');",
        "INSERT INTO public.m (member_id, project_id, user_ref, role, joined_at, note) VALUES (3, 4, 'u3', 'editor', '2024-01-02 03:04:05', NULL);",
        "COMMIT;",
        "INSERT INTO public.m (member_id, project_id, user_ref, role, joined_at, note) VALUES (4, 5, 'u4', 'x', '2024-01-02 03:04:05', 'never closed",
        "more text; still quoted);",
    ]
    lines = [(i + 1, t) for i, t in enumerate(text)]
    df = spark.createDataFrame([("d1", n, t) for n, t in lines], "dump_name string, line_no long, line string")
    got = sorted((r["line_no"], r["statement"]) for r in sqldump.statements(df).collect())
    assert got == python_statements(lines)
    parsed = {r["line_no"]: r["values"] for r in sqldump.parse_inserts(sqldump.statements(df)).collect()}
    assert sorted(parsed) == [6, 7, 11]
    assert parsed[6]["note"] == "it's fine"
    assert parsed[7]["note"] == "line one\n\n-- not a comment; still the note\nline four; "
    assert parsed[11]["note"] is None and parsed[11]["member_id"] == "3"


def test_date_window_bounds_are_inclusive(spark):
    from strongbox.operators.entities import filter_date_window

    ts = [datetime.datetime(2020, 1, 1), datetime.datetime(2020, 12, 31), datetime.datetime(2020, 12, 31, 0, 0, 0, 1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id long, t timestamp_ntz")
    got = sorted(r["id"] for r in filter_date_window(df, "t", "2020-01-01", "2020-12-31").collect())
    assert got == [0, 1]
    assert filter_date_window(df, "t", None, None).count() == 4
    assert df.where(F.col("t").isNull()).count() == 1


def test_fingerprint_difference_agrees_with_exact(spark):
    a = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, "a"), (3, "x", "y")], "k long, u string, v string")
    b = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "x", "y"), (3, "x", "y")], "k long, u string, v string")
    exact = multiset_difference(a, b).first().asDict()
    hashed = multiset_difference(a, b, fingerprint=True).first().asDict()
    assert exact == hashed == {"n_missing": 2, "n_extra": 2}
    by_key = {r["k"]: (r["n_missing"], r["n_extra"]) for r in multiset_difference(a, b, by=["k"], fingerprint=True).collect()}
    assert by_key == {1: (1, 0), 2: (1, 1), 3: (0, 1)}


def test_entity_keys_drop_null_ids_and_keep_the_earliest_time(spark):
    from strongbox.operators.entities import filter_attributes, select_entity_keys
    from strongbox.plans.plan import Chapter, Selection
    from strongbox.sources.tables import FrameSource

    t = datetime.datetime
    rows = [(1, "closed", t(2023, 5, 1)), (1, "closed", t(2023, 1, 1)), (None, "closed", t(2023, 2, 1)),
            (2, "closed", None), (3, "Closed", t(2023, 3, 1)), (4, "closed", t(2024, 1, 1)), (5, None, t(2023, 1, 1))]
    df = spark.createDataFrame(rows, "id long, status string, at timestamp_ntz")
    chapter = Chapter("c", "ns", "things", "id",
                      selection=Selection(where="status = 'closed'", time_column="at", start="2023-01-01", end="2023-12-31"))
    got = {r["entity_id"]: r["created_at"] for r in select_entity_keys(FrameSource({"things": df}), chapter).collect()}
    assert got == {1: t(2023, 1, 1)}
    picked = filter_attributes(df, ["status=open", "status=closed"]).select("id").collect()
    assert sorted(r["id"] for r in picked if r["id"] is not None) == [1, 1, 2, 4]


def test_dump_loader_matches_sequential_split_on_the_tables(spark, data_root):
    from strongbox.queries.transfer import import_insert_statements

    for name in ("sf0.001", "odd"):
        folder = data_root / name
        if not folder.exists():
            folder = data_root.parent / name
        raw = spark.read.parquet(str(folder / "dump_lines.parquet")).dropDuplicates(["dump_name", "line_no"]).collect()
        files = {}
        for r in sorted(raw, key=lambda r: (r["dump_name"], r["line_no"])):
            files.setdefault(r["dump_name"], []).append((r["line_no"], r["line"]))
        want = sorted(
            (d, start)
            for d, ls in files.items()
            for start, text in python_statements(ls)
            if text.lstrip().upper().startswith("INSERT") and "DATABASE" not in text.upper()
        )
        got = sorted((r["dump_name"], r["line_no"]) for r in import_insert_statements(spark, str(folder)).collect())
        assert got == want


def test_project_descendants_match_search_on_the_tables(spark, data_root):
    from strongbox.queries.catalog import project_descendants
    from strongbox.queries.inspect import select_entity_keys

    for name in ("sf0.001", "odd"):
        folder = data_root / name
        if not folder.exists():
            folder = data_root.parent / name
        edges = [(r["project_id"], r["parent_id"]) for r in spark.read.parquet(str(folder / "projects.parquet")).collect()]
        roots = [r["entity_id"] for r in select_entity_keys(spark, str(folder)).where("chapter = 'projects'").collect()]
        got = {(r["root_id"], r["project_id"]): r["depth"] for r in project_descendants(spark, str(folder)).collect()}
        assert got == brute_descendants(edges, roots)


def test_fingerprints_tell_nested_nulls_apart(spark):
    schema = "s struct<x string, y string>, a array<string>, m map<string, string>"
    a = spark.createDataFrame([(("x", None), ["a"], {"k": None}), (None, None, None)], schema)
    b = spark.createDataFrame([((None, "x"), ["a"], {"k": None}), ((None, None), None, None)], schema)
    c = spark.createDataFrame([(("x", None), ["a", None], {"k": None}), (None, [], None)], schema)
    for other, difference in ((a, 0), (b, 2), (c, 2)):
        got = multiset_difference(a, other, fingerprint=True).first().asDict()
        assert got == {"n_missing": difference, "n_extra": difference}


def test_sizes_of_chapters_with_ids_of_different_types(spark):
    from strongbox.operators.sizing import entity_sizes
    from strongbox.plans.plan import Chapter, Plan, Step
    from strongbox.sources.tables import FrameSource

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a")], "n long, t string")
    plan = Plan("t", (Chapter("numbers", "ns", "rows", "n", (Step("own", "partial", 1, "rows", "n"),)),
                      Chapter("texts", "ns", "rows", "t", (Step("own", "partial", 1, "rows", "t"),))))
    ids = {"numbers": keys(spark, [1, 9]), "texts": spark.createDataFrame([("a",)], "entity_id string")}
    got = {(r["chapter"], r["entity_id"]): (r["n_rows"], r["bytes"]) for r in entity_sizes(plan, FrameSource({"rows": rows}), ids).collect()}
    assert got == {("numbers", "1"): (2, 18), ("numbers", "9"): (0, 0), ("texts", "a"): (3, 19)}


def test_inserts_in_any_case_with_several_value_lists(spark):
    # made-up dump lines for the test
    text = ["\t", "insert into m (a, b) values (1, 'x'), (2, NULL);", "INSERT INTO m (a, b) VALUES (3);"]
    df = spark.createDataFrame([("d", n + 1, t) for n, t in enumerate(text)], "dump_name string, line_no long, line string")
    got = [(r["line_no"], r["values"]) for r in sqldump.parse_inserts(sqldump.statements(df)).orderBy("line_no", F.col("values")["a"]).collect()]
    assert got == [(2, {"a": "1", "b": "x"}), (2, {"a": "2", "b": None}), (3, None)]


def test_exported_inserts_load_back_unchanged(spark):
    from strongbox.sources.exports import insert_statements

    # made-up text values for the test
    texts = ["plain", "", None, "it's", "two\nlines\r", "back\\slash", "not a break: \\n", "\\\n", "); INSERT", "''"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    lines = insert_statements(df, "m").select(F.lit("d").alias("dump_name"), F.monotonically_increasing_id().alias("line_no"), "statement")
    got = {int(r["values"]["id"]): r["values"]["t"] for r in sqldump.parse_inserts(lines, backslash_escapes=True).collect()}
    assert got == dict(enumerate(texts))
