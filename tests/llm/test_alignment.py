"""Token alignment against a plain walk over decoded bytes."""

import os
from collections import Counter

import pytest

from strongbox.llm import alignment

# Made up for the tests: damaged, mixed and very long texts.
TEXTS = [
    None, "", " ", "  two  spaces ", "\n\nlines\r\nand\ttabs \n x();\r\n", "Plain words, plain words.", "Plain words, plain words.",
    "né 中文 😀👩‍👩‍👧 ①ﬁ   ​", "an ▁ is read as a space", "<s>no</s> <|endoftext|> <0x0A>", "a\0b", "x" * 40_000, "word " * 9_000, "é" * 3_000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(text, encoders):
    """Tokens of both kinds and the links between them, found by adding up decoded bytes."""
    if not text:
        return [], [], []
    sides = []
    for ids, of in (
        (encoders.first.encode(" " + text, add_special_tokens=False).ids, encoders.first_bytes), (encoders.second.encode(text), encoders.second_bytes)
    ):
        if b"".join(of[i] for i in ids) != (" " + text).encode():
            return [], [], []
        at, ends = 0, {}
        for place, i in enumerate(ids):
            at += len(of[i])
            ends[at] = place
        sides.append((ids, ends))
    (a, ends_a), (b, ends_b) = sides
    return a, b, [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]


def test_alignment_equals_a_plain_walk(spark, files):
    docs = spark.createDataFrame([(i % 9 or None, t, 5) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_a int")
    found = alignment.align(docs.repartition(3), *files)
    encoders = alignment.Encoders(*files)
    assert encoders.cuts
    walks = [walked(t, encoders) for t in TEXTS]
    number = Counter((a[i], b[j]) for a, b, links in walks for i, j in links)
    best = {b: max(n for (_, other), n in number.items() if other == b) for _, b in number}
    expected = []
    for place, (a, b, links) in enumerate(walks):
        groups, i0, j0 = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, a[i0 : i + 1])) + "|" + ",".join(map(str, b[j0 : j + 1])))
            i0, j0 = i + 1, j + 1
        pairs = [(a[i], b[j]) for i, j in links]
        sums = len(links), len(links), sum(number[p] == best[p[1]] for p in pairs), sum(number[p] for p in pairs)
        expected.append((place % 9 or None, len(a), len(b), *sums, ";".join(groups)))
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert sorted(map(tuple, found.documents.select(*columns).collect()), key=repr) == sorted(expected, key=repr)
    assert {(r["a"], r["b"]): r["n"] for r in found.pairs.collect()} == number


def test_an_empty_table_gives_no_rows(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files).documents.count() == 0
