"""A small map of bits that tells, ahead of a shuffle, which rows cannot match a large key set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that a key takes when Spark sends a key set whole to every task.
KEY_BYTES = 8
#: Bits for each key: one row in sixteen that matches no key is then kept.
KEY_BITS = 16
#: The map has at most so many 64-bit words (8 MB). Beyond 4 million keys it keeps more rows, never fewer.
MOST_WORDS = 1 << 20
#: Types whose equal values have equal hashes.
HASHABLE = ("tinyint", "smallint", "int", "bigint", "string", "date", "timestamp", "timestamp_ntz")


def may_match(keys: DataFrame, *values: Column) -> Column:
    """A condition that holds wherever ``values`` equal a row of ``keys``, and for few other rows.

    Joins with the keys stay exact; this only spares them the shuffle of rows that
    cannot match. ``keys`` is counted and read again, so it should be stored, and
    its types must be those of ``values``. A key set that Spark broadcasts needs no
    map, as nothing is shuffled then: the condition is simply true.
    """
    spark = keys.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # A negative size turns broadcast joins off.
    broadcast = -1 if setting.startswith("-") else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    n_keys = keys.count()
    if n_keys * KEY_BYTES <= broadcast:
        return F.lit(True)
    words = min(MOST_WORDS, 1 << max(0, (n_keys * KEY_BITS - 1) // 64).bit_length())

    def word(value: Column) -> Column:
        return F.shiftrightunsigned(value, 6) % words

    digest = F.xxhash64(*keys.columns)
    ones = keys.select(word(digest).alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), digest.bitwiseAND(63).cast("int")).alias("bits"))
    every = ones.unionAll(spark.range(words).select("id", F.lit(0).cast("bigint")))
    mapped = every.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    whole = mapped.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("map")).select(F.col("map.bits"))
    own = F.xxhash64(*values)
    return F.getbit(F.get(whole.scalar(), word(own).cast("int")), own.bitwiseAND(63).cast("int")) == 1
