"""The Merkle manifest against a plain recursion over all digests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strongbox.llm import manifest

COLUMNS = "doc_id bigint, source string, text string, root string, n int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests):
    """The root, and for every leaf the siblings on its way up."""
    paths, members = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    paths[leaf] += "".join(digests[i] for i in run if i != own)
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        digests = [sha("".join(digests[i] for i in run)) for run in runs]
    return digests[0], paths


def expected(rows):
    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha(field(doc_id) + field(source) + field(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([d for *_, d in sorted(groups[s])]) for s in order]
    root, above = tree([t[0] for t in trees])
    return sorted((leaf, t[0], root, own + up) for s, t, up in zip(order, trees, above) for (*_, leaf), own in zip(sorted(groups[s]), t[1]))


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_places_of_a_block_are_all_different(levels):
    places = [manifest.address(levels, d, i) for d in range(levels) for i in range(16**d)]
    assert sorted(places) == list(range(manifest.size(levels)))
    assert places[0] == 0


def test_subtrees_of_half_the_height_lie_together():
    bottom = [manifest.address(4, 2, 5)] + [manifest.address(4, 3, 80 + i) for i in range(16)]
    assert bottom == list(range(manifest.size(2) * 6, manifest.size(2) * 7))


def test_manifest_equals_a_plain_recursion(spark):
    odd = [(None, None, None, "r", 1), (None, "", "", "r", 1), (7, "a", "same", "r", 1), (7, "a", "same", "r", 1), (7, "a", "other é", "r", 1), (-3, "z" * 300, "x" * 100_000, "r", 1)]
    rows = odd + [(i, "hot", f"Text {i}", "r", 1) for i in range(4200)] + [(i, f"s{i}", "one leaf", "r", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("received", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.verify(docs.repartition(7), "source", "doc_id", ["doc_id", "source", "text"], {"text": "received"}).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], "".join(p["siblings"] for p in r["proof"])) for r in got) == expected(rows)
    changed = {i for i, _, text, *_ in rows if i is not None and i % 5 == 0 and text != text.lower()}
    assert {r["doc_id"] for r in got if not r["verified"]} == changed
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert manifest.verify(docs, "source", "doc_id", ["doc_id", "text"], {"text": "text"}).count() == 0
