"""The order in which parents come first, against following every parent link."""

import pytest

from strongbox.operators import graph
from strongbox.queries import transfer


def walked(parents):
    """Batch and blocking id of every row."""
    out = {}
    for start in parents:
        path, at = [start], start
        while (up := parents[at]) is not None and up != at and up in parents and up not in path:
            path.append(up)
            at = up
        if up is None or up == at:
            out[start] = len(path), None
        elif up not in parents:
            out[start] = None, up
        else:
            out[start] = None, min(path[path.index(up) :])
    return out


def result(frame):
    return {r[0]: (r["batch"], r["blocked_by"]) for r in frame.collect()}


def test_chains_cycles_and_missing_parents(spark):
    chain = {i: i - 1 for i in range(2, 41)} | {1: None}
    cycles = {100: 101, 101: 102, 102: 100, 103: 101, 104: 103, 110: 110, 111: 110, 120: 121, 121: 120} | {i: i + 1 for i in range(200, 213)} | {213: 200}
    parents = chain | cycles | {50: 999, 51: 50, 52: 51}
    rows = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert result(graph.parents_first(rows, "id", "parent")) == walked(parents)
    assert graph.parents_first(rows.limit(0), "id", "parent").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_projects_are_loaded_after_their_parents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    parents = {r[0]: r[1] for r in spark.read.parquet(f"{path}/projects.parquet").select("project_id", "parent_id").collect()}
    assert result(transfer.restore_parents_first(spark, path)) == walked(parents)
