"""Positions of pattern matches against Python's own search."""

import random
import re
import time

from pyspark.sql import functions as F

from strongbox.llm import spans


def test_positions_equal_a_plain_search(spark):
    draw = random.Random(3)
    texts = ["", "é", "12", "1é" * 3000, "é 22 " * 257, "a" * 255 + "7"] + ["".join(draw.choices("ab 12é😀\n", k=draw.randint(1, 3000))) for _ in range(60)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    got = {r["i"]: r["found"] for r in frame.select("i", spans.matches(F.col("text"), "[0-9]+").alias("found")).collect()}
    for i, text in enumerate(texts):
        expected, end = [], 0
        for m in re.finditer("[0-9]+", text):
            expected.append((m.start(), m.end(), m.group(), text[end : m.start()][-40:]))
            end = m.end()
        assert [tuple(s) for s in got[i]] == expected
    assert not got[len(texts)]


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(n):
        frame = spark.createDataFrame([("ab@c.de " * n,)], "text string")
        start = time.perf_counter()
        assert frame.select(F.size(spans.matches(F.col("text"), "[a-z]+@[a-z.]+")).alias("n")).first()["n"] == n
        return time.perf_counter() - start

    seconds(25_000)
    assert seconds(100_000) < 10 * max(seconds(25_000), 0.3)
