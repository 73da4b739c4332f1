"""Dump loading against a sequential reader."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from strongbox.queries import transfer
from strongbox.sources import sqldump

LINES = "dump_name string, line_no long, line string"


def split_values(text):
    """Value lists of an INSERT, read character by character."""
    lists, values, token, quoted, at = [], None, "", False, 0
    while at < len(text):
        c = text[at]
        if quoted:
            if c == "'" and text[at + 1 : at + 2] == "'":
                token, at = token + "'", at + 1
            elif c == "'":
                quoted = False
                values.append(token)
                token = None
            else:
                token += c
        elif c == "'":
            token, quoted = "", True
        elif c == "(":
            values, token = [], ""
        elif c in ",)" and values is not None:
            if token is not None:
                values.append(None if token.strip() in ("NULL", "DEFAULT") else token.strip())
            token = ""
            if c == ")":
                lists.append(values)
                values = None
        elif token is not None:
            token += c
        at += 1
    return lists


def uncopied(field):
    if field == "\\N":
        return None
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}.get(m[1], m[1]), field)


def read(lines, table):
    """Rows of one dump as dictionaries of texts."""
    rows, columns, made, statement = [], None, None, ""
    for line in lines:
        if columns is not None:
            if line == "\\.":
                columns = None
            elif wanted:
                rows.append(dict(zip(columns, map(uncopied, line.split("\t")))))
            continue
        if not statement and (line.startswith(("--", "\\")) or not line.strip()):
            continue
        statement += line + "\n"
        if statement.count("'") % 2 or not line.rstrip().endswith(";"):
            continue
        if m := re.match(r"COPY (\S+) \((.*)\) FROM stdin;", statement):
            columns, wanted = m[2].split(", "), m[1] == table
        elif m := re.match(rf"CREATE TABLE {re.escape(table)} \((.*)\);", statement, re.S):
            made = [part.split()[0] for part in m[1].strip().split("\n")]
        elif m := re.match(rf"INSERT INTO {re.escape(table)}\s*(?:\((.*?)\))?\s*VALUES(.*);", statement, re.S):
            names = m[1].split(", ") if m[1] else made
            rows += [dict(zip(names, values, strict=True)) for values in split_values(m[2])]
        statement = ""
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_tasks_equal_a_sequential_reader(spark, data_root, folder):
    convert = {
        "task_id": int, "project_id": int, "done": lambda v: v in ("t", "true"), "estimate": Decimal, "due_on": date.fromisoformat,
        "updated_at": datetime.fromisoformat,
    }
    dumps = {}
    for r in spark.read.parquet(f"{data_root}/{folder}/copy_dump_lines.parquet").orderBy("line_no").collect():
        dumps.setdefault(r["dump_name"], []).append(r["line"])
    got = transfer.load_copy_dumps(spark, f"{data_root}/{folder}")
    names = got.columns[1:]
    expected = []
    for name, lines in dumps.items():
        for row in read(lines, "public.tasks"):
            expected.append((name, *(None if row.get(c) is None else convert.get(c, str)(row[c]) for c in names)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_values_go_by_position_and_what_is_not_understood_fails(spark):
    # made-up dump lines for the test
    def load(*text):
        lines = spark.createDataFrame([("d", n + 1, t) for n, t in enumerate(text)], LINES)
        schema = spark.createDataFrame([], "a int, b int, c string").schema
        return sorted((tuple(r)[1:] for r in sqldump.load_tables(lines, {"m": schema})["m"].collect()), key=repr)

    made = "CREATE TABLE m (b numeric(8,2), a int, c text, CONSTRAINT one PRIMARY KEY (a));"
    assert load("INSERT INTO m (a, b) VALUES (DEFAULT, 1), (2, DEFAULT);") == [(2, None, None), (None, 1, None)]
    assert load(made, "INSERT INTO m VALUES (1, 2, '(3, 4), ;') ON CONFLICT DO NOTHING;") == [(2, 1, "(3, 4), ;")]
    assert load("COPY m (c, a) FROM stdin;", "x\\\\n\\ty\t7", "\\.", "-- end") == [(7, None, "x\\n\ty")]
    for broken in ("INSERT INTO m (a, b) VALUES (1);", "INSERT INTO m (a) VALUES ('x');", "INSERT INTO m (a) VALUES (1 + 2);"):
        with pytest.raises(Exception):
            load(broken)


def test_longer_dumps_take_no_more_jobs(spark):
    """With adaptive execution, which splits a query into jobs by the sizes it measures, turned off."""
    def jobs(n):
        tracker, group = spark.sparkContext.statusTracker(), f"dump-{n}"
        text = ["INSERT INTO m (a) VALUES ('x", "y');"] * n
        lines = spark.createDataFrame([("d", i + 1, t) for i, t in enumerate(text)], LINES)
        spark.sparkContext.setJobGroup(group, group)
        assert sqldump.statements(lines).count() == n
        spark.sparkContext.setJobGroup("", "")
        return len(tracker.getJobIdsForGroup(group))

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert jobs(16_000) == jobs(1_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
