import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.functions.sizes import bytes_to_gb, pretty_size, row_bytes
from strongbox.functions.text import attribute_map, entity_address, parse_catalog_time, split_arguments

PRETTY_CASES = [
    (0, "0 B"),
    (100, "100 B"),
    (1023, "1023 B"),
    (1024, "1 KB"),
    (1152, "1.12 KB"),
    (1536, "1.5 KB"),
    (154770, "151.14 KB"),
    (1048575, "1024 KB"),
    (1 << 20, "1 MB"),
    (1 << 60, "1024 PB"),
    (1025, "1 KB"),
    (1408, "1.38 KB"),
    (1664, "1.62 KB"),
    (5632, "5.5 KB"),
    (3150848, "3 MB"),
    (104847114, "99.99 MB"),
    (7 << 40, "7 TB"),
    ((1 << 63) - 1, "8192 PB"),
    (None, None),
]


def test_pretty_size_examples(spark):
    df = spark.createDataFrame([(b,) for b, _ in PRETTY_CASES], "b long")
    got = {r["b"]: r["s"] for r in df.select("b", pretty_size("b").alias("s")).collect()}
    assert got == {b: s for b, s in PRETTY_CASES}


def test_bytes_to_gb(spark):
    df = spark.createDataFrame([(0,), (1 << 30,), (int(1.125 * (1 << 30)),), (int(2.675 * (1 << 30)),)], "b long")
    got = [r["g"] for r in df.select(bytes_to_gb("b").alias("g")).orderBy("b").collect()]
    assert got == [0.0, 1.0, 1.12, 2.67]


def test_row_bytes_rules(spark):
    schema = T.StructType(
        [
            T.StructField("i", T.IntegerType()),
            T.StructField("l", T.LongType()),
            T.StructField("b", T.BooleanType()),
            T.StructField("d", T.DateType()),
            T.StructField("dec", T.DecimalType(12, 2)),
            T.StructField("s", T.StringType()),
            T.StructField("a", T.ArrayType(T.StringType())),
            T.StructField("st", T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])),
            T.StructField("m", T.MapType(T.StringType(), T.IntegerType())),
        ]
    )
    rows = [
        (1, 2, True, datetime.date(2024, 1, 1), None, "ü", ["ab", None, ""], ("xyz", None), {"k": 1}),
        (None, None, None, None, None, None, None, None, None),
        (None, None, None, None, None, "", [], (None, None), {}),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(row_bytes(schema)).collect()]
    # 4 + 8 + 1 + 4 + 0 + 2 ("ü" is two UTF-8 bytes) + 2 + 3 + (1 + 4)
    assert got == [4 + 8 + 1 + 4 + 2 + 2 + 3 + 5, 0, 0]


def test_attribute_map_last_wins_and_first_split(spark):
    # made-up run arguments for the test
    rows = [(["plan=team", "note=a=b=c", "plan=enterprise", "bare", "empty="],), (None,), ([],)]
    df = spark.createDataFrame(rows, "a array<string>")
    got = [r[0] for r in df.select(attribute_map("a")).collect()]
    assert got[0] == {"plan": "enterprise", "note": "a=b=c", "empty": ""}
    assert got[1] == {} and got[2] == {}
    assert split_arguments(["plan=team", "x=1=2", "plan=enterprise"]) == {"plan": "enterprise", "x": "1=2"}
    with pytest.raises(ValueError):
        split_arguments(["novalue"])


def test_parse_catalog_time(spark):
    texts = ["2024-06-30", "2024-06-30 00:00:00", "2024-06-30T00:00:01", "2024-06-30 10:11:12.5", "None", "", None,
             "2024-02-30", "30/06/2024", "2024-06-30 10:11:12.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_catalog_time("t")).collect()]
    assert got == [
        datetime.datetime(2024, 6, 30),
        datetime.datetime(2024, 6, 30),
        datetime.datetime(2024, 6, 30, 0, 0, 1),
        datetime.datetime(2024, 6, 30, 10, 11, 12, 500000),
        None, None, None, None, None, None,
    ]


def test_entity_address_is_prefix_free(spark):
    ids = ["1", "10", "007", "a/b", "O'B", "zürich", "a b", "x*y", "~"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["a"] for r in df.select("id", entity_address(F.lit("run"), F.lit("tenants"), "id").alias("a")).collect()}
    assert got["a/b"] == "run/chapters/tenants/a%2Fb"
    assert got["O'B"] == "run/chapters/tenants/O%27B"
    assert got["zürich"] == "run/chapters/tenants/z%C3%BCrich"
    assert got["a b"] == "run/chapters/tenants/a+b"
    addresses = list(got.values())
    assert len(set(addresses)) == len(addresses)
    for a in addresses:
        assert not any(b != a and b.startswith(a + "/") for b in addresses)
