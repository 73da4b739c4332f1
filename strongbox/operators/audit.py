"""Checks that guard purges and restores: multiset equality, duplicates, schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _groupable(c: Column, dtype: T.DataType) -> Column:
    """A form of the value that can be grouped and compared: maps become sorted entry arrays."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.MapType, T.ArrayType, T.StructType)):
        return F.transform(c, lambda x: _groupable(x, dtype.elementType))
    if isinstance(dtype, T.StructType) and any(isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)) for f in dtype.fields):
        return F.when(c.isNull(), F.lit(None)).otherwise(
            F.struct(*[_groupable(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields])
        )
    return c


def groupable(df: DataFrame) -> DataFrame:
    return df.select(*[_groupable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with ``copies``; NULL equals NULL.

    Grouping is by the whole row, with partial aggregation before the shuffle,
    so a row repeated a million times is one counter per task.
    """
    g = groupable(df)
    return g.groupBy(*[F.col(f"`{c}`") for c in g.columns]).agg(F.count(F.lit(1)).cast("long").alias("copies")).where(
        F.col("copies") > 1
    )


def _flagged(c: Column, dtype: T.DataType) -> Column:
    """The value beside a NULL flag, at every depth, and with the length of arrays: hashes skip NULLs."""
    if isinstance(dtype, T.ArrayType):
        return F.struct(c.isNull(), F.size(c), F.transform(c, lambda x: _flagged(x, dtype.elementType)))
    if isinstance(dtype, T.StructType):
        return F.struct(c.isNull(), *[_flagged(c.getField(f.name), f.dataType) for f in dtype.fields])
    return F.struct(c.isNull(), c)


def fingerprinted(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus three hashes of the other columns.

    Rows that differ only in where their NULLs are, also inside structs and
    arrays, get different fingerprints.
    """
    g = groupable(df)
    cols = [_flagged(F.col(f"`{f.name}`"), f.dataType) for f in g.schema.fields if f.name not in keep]
    return g.select(
        *[F.col(f"`{c}`") for c in keep],
        F.xxhash64(*cols).alias("__h1"),
        F.hash(*cols).cast("long").alias("__h2a"),
        F.xxhash64(F.lit("salt"), *cols).alias("__h2b"),
    )


def digest_sums(schema: T.StructType) -> list[Column]:
    """``digest_a, digest_b``: sums of two hashes over all rows of a group.

    They do not depend on the order of the rows, count repeated ones, and tell
    a NULL from an empty value. Sums of parts add up to the sum of the whole.
    """
    cols = [_flagged(_groupable(F.col(f"`{f.name}`"), f.dataType), f.dataType) for f in schema.fields]
    hashes = F.xxhash64(*cols), F.xxhash64(F.lit("salt"), *cols)
    return [F.sum(h.cast("decimal(20,0)")).cast("decimal(38,0)").alias(name) for h, name in zip(hashes, DIGESTS)]


DIGESTS = ("digest_a", "digest_b")


def multiset_difference(
    expected: DataFrame, actual: DataFrame, by: list[str] | None = None, fingerprint: bool = False
) -> DataFrame:
    """``n_missing, n_extra``: rows of ``expected`` absent from ``actual`` and the reverse; see :func:`multiset_counts`."""
    return multiset_counts(expected, actual, by, fingerprint).drop("n_expected", "n_actual")


def multiset_counts(
    expected: DataFrame, actual: DataFrame, by: list[str] | None = None, fingerprint: bool = False
) -> DataFrame:
    """``n_expected, n_actual`` rows, and ``n_missing, n_extra``: those that only one side holds.

    Both sides must have the same column names, order and types, else this
    raises. Counts respect multiplicity and NULL equals NULL. It is one
    aggregation over the union of both sides, so each side is read once. With
    ``by``, the counts are per value of those columns (which must be among
    the compared ones); otherwise there is one row.

    With ``fingerprint`` the shuffle carries three 64-bit hashes per row
    instead of the row itself, which matters when slices are terabytes; two
    different rows are then conflated only if all three hashes collide.
    """
    if [(f.name, f.dataType) for f in expected.schema.fields] != [(f.name, f.dataType) for f in actual.schema.fields]:
        raise ValueError(
            f"schemas differ: {expected.schema.simpleString()} vs {actual.schema.simpleString()}"
        )
    by = by or []
    if fingerprint:
        expected, actual = fingerprinted(expected, by), fingerprinted(actual, by)
    e = groupable(expected).withColumn("__e", F.lit(1)).withColumn("__a", F.lit(0))
    a = groupable(actual).withColumn("__e", F.lit(0)).withColumn("__a", F.lit(1))
    cols = [F.col(f"`{c}`") for c in expected.columns]
    per_row = e.unionByName(a).groupBy(*cols).agg(F.sum("__e").alias("__ne"), F.sum("__a").alias("__na"))
    grouped = per_row.groupBy(*by) if by else per_row
    return grouped.agg(
        F.coalesce(F.sum("__ne"), F.lit(0)).cast("long").alias("n_expected"),
        F.coalesce(F.sum("__na"), F.lit(0)).cast("long").alias("n_actual"),
        F.coalesce(F.sum(F.greatest(F.col("__ne") - F.col("__na"), F.lit(0))), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.sum(F.greatest(F.col("__na") - F.col("__ne"), F.lit(0))), F.lit(0)).cast("long").alias("n_extra"),
    )


def compare_schemas(archived: T.StructType, target: T.StructType) -> list[tuple]:
    """Position-by-position comparison of two schemas.

    Returns ``(position, archived_name, archived_type, target_name,
    target_type, match)`` for positions 1..n of the longer schema.
    """
    rows = []
    n = max(len(archived.fields), len(target.fields))
    for i in range(n):
        a = archived.fields[i] if i < len(archived.fields) else None
        t = target.fields[i] if i < len(target.fields) else None
        an, at = (a.name, a.dataType.simpleString()) if a else (None, None)
        tn, tt = (t.name, t.dataType.simpleString()) if t else (None, None)
        rows.append((i + 1, an, at, tn, tt, a is not None and t is not None and an == tn and at == tt))
    return rows


SCHEMA_CHECK = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("archived_name", T.StringType()),
        T.StructField("archived_type", T.StringType()),
        T.StructField("target_name", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("match", T.BooleanType()),
    ]
)


class SchemaMismatch(ValueError):
    """An archived schema and a target schema disagree by position."""


def require_same_schema(archived: T.StructType, target: T.StructType, what: str = "target") -> None:
    bad = [r for r in compare_schemas(archived, target) if not r[5]]
    if bad:
        raise SchemaMismatch(f"{what} schema differs at positions {[r[0] for r in bad]}: {bad}")
