"""Reading source tables by name.

A :class:`TableSource` hands out DataFrames by table name. The Parquet form
reads ``<root>/<name>.parquet`` (a file or a folder of part files); the
metastore form reads ``spark.table``. Both keep the source's own column
names, order and types, and leave predicate and column pruning to Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableSource:
    """Hands out source tables as DataFrames."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)


@dataclass
class ParquetSource(TableSource):
    """Tables stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


@dataclass
class MetastoreSource(TableSource):
    """Tables registered in the session catalog, optionally under one database."""

    spark: SparkSession
    database: str | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}" if self.database else name)


class TableNotListed(LookupError):
    """The directory does not list the table for that namespace and schema."""


def listed_tables(directory: DataFrame, namespace: str, schema: str) -> DataFrame:
    """Names of the tables the directory lists for one namespace and schema (exact text)."""
    return (
        directory.where((F.col("namespace") == F.lit(namespace)) & (F.col("schema_name") == F.lit(schema)))
        .select("table_name")
        .distinct()
    )


def scan_source(source: TableSource, directory: DataFrame, namespace: str, schema: str, table: str) -> DataFrame:
    """Reads ``table`` of ``namespace.schema`` after checking that the directory lists it.

    The check reads only the small directory table; the returned DataFrame is
    the source table itself, every row and column as stored.
    """
    hit = (
        directory.where(
            (F.col("namespace") == F.lit(namespace))
            & (F.col("schema_name") == F.lit(schema))
            & (F.col("table_name") == F.lit(table))
        )
        .limit(1)
        .count()
    )
    if hit == 0:
        raise TableNotListed(f"{namespace}.{schema}.{table} is not listed")
    return source.table(table)


class FrameSource(TableSource):
    """Named DataFrames first, then another source: for tables derived on the fly."""

    def __init__(self, frames: dict[str, DataFrame], fallback: TableSource | None = None):
        self.frames = frames
        self.fallback = fallback
        self.spark = next(iter(frames.values())).sparkSession if frames else fallback.spark

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback.table(name)


@dataclass
class JdbcSource(TableSource):
    """Tables of a database read over JDBC, split into parallel range reads.

    ``partitions`` maps a table name to ``(column, lower, upper, n)``: the
    numeric or date column and bounds Spark uses to issue ``n`` range queries
    at once. Tables without an entry are read in one query, which suits only
    small tables. Join keys are not pushed into the database, so a caller that
    slices by a key range should filter on it so the range reaches the query.
    """

    spark: SparkSession
    url: str
    properties: dict
    schema: str | None = None
    partitions: dict | None = None

    def table(self, name: str) -> DataFrame:
        qualified = f"{self.schema}.{name}" if self.schema else name
        spec = (self.partitions or {}).get(name)
        if spec is None:
            return self.spark.read.jdbc(self.url, qualified, properties=self.properties)
        column, lower, upper, n = spec
        return self.spark.read.jdbc(
            self.url, qualified, column=column, lowerBound=lower, upperBound=upper, numPartitions=n,
            properties=self.properties,
        )


class RoutedSource(TableSource):
    """Reads each table from the store of the namespace that lists it.

    Plans name a namespace per chapter, and a namespace can live in its own
    database or folder. ``directory`` (``namespace, table_name``) says where
    each table lives; it is configuration-sized and read once. A name listed
    in two routed namespaces is ambiguous and refused.
    """

    def __init__(self, directory: DataFrame, stores: dict[str, TableSource], default: TableSource | None = None):
        self.spark = directory.sparkSession
        self.stores = stores
        self.default = default
        self.home: dict[str, set[str]] = {}
        for r in directory.select("namespace", "table_name").distinct().collect():
            if r["namespace"] in stores:
                self.home.setdefault(r["table_name"], set()).add(r["namespace"])

    def table(self, name: str) -> DataFrame:
        homes = self.home.get(name, set())
        if len(homes) > 1:
            raise LookupError(f"table {name!r} is listed in several namespaces: {sorted(homes)}")
        if homes:
            return self.stores[next(iter(homes))].table(name)
        if self.default is None:
            raise TableNotListed(f"table {name!r} is not listed in any routed namespace")
        return self.default.table(name)
