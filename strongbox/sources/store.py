"""Versioned working tables on plain Parquet.

Parquet has no DELETE, and a Spark job cannot overwrite the table it reads.
A :class:`VersionedTable` therefore keeps numbered versions, each written
whole by one Spark job and made visible only by a marker file written after
that job succeeded:

* a ``base`` version holds the complete table (a copy, or a purge remainder);
* a ``delta`` version holds rows appended on top of the latest base, with a
  label naming what appended them, so an interrupted restore can tell which
  appends already happened and neither loses nor repeats rows;
* a ``drop`` version holds nothing: from it on, there is no table until it is
  created again.

The table's rows are the latest committed base plus every committed delta that
the base does not replace. A base names the last version it was made from, so
rows appended while it was written stay. A version without a marker is an
unfinished write and is ignored. Replaced versions stay readable for running
jobs until :meth:`VersionedTable.remove_superseded` frees their storage.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strongbox.sources import fs

MARKER = "_COMMITTED"
SCHEMA_FILE = "_schema.json"


@dataclass
class Version:
    number: int
    kind: str
    label: str | None
    path: str
    through: int = 0


class TableExists(FileExistsError):
    pass


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- metadata -----------------------------------------------------------
    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.root}/{SCHEMA_FILE}") and bool(self.live_versions())

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(fs.read_text(self.spark, f"{self.root}/{SCHEMA_FILE}")))

    def versions(self) -> list[Version]:
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            if not name.startswith("v="):
                continue
            path = f"{self.root}/{name}"
            marker = f"{path}/{MARKER}"
            if not fs.exists(self.spark, marker):
                continue
            meta = json.loads(fs.read_text(self.spark, marker))
            out.append(Version(int(name[2:]), meta["kind"], meta.get("label"), path, meta.get("through") or int(name[2:])))
        return sorted(out, key=lambda v: v.number)

    def live_versions(self) -> list[Version]:
        vs = self.versions()
        last = next((v for v in reversed(vs) if v.kind != "delta"), None)
        if last is None or last.kind == "drop":
            return []
        return [last, *(v for v in vs if v.kind == "delta" and v.number > last.through)]

    def labels(self) -> set[str]:
        return {v.label for v in self.live_versions() if v.label}

    def _next_number(self) -> int:
        names = [n for n in fs.list_dirs(self.spark, self.root) if n.startswith("v=")]
        return max((int(n[2:]) for n in names), default=0) + 1

    # -- reading -------------------------------------------------------------
    def read(self) -> DataFrame:
        """The table's current rows, read with its stored schema."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.root}")
        return self._rows(self.live_versions())

    def _rows(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(v.path for v in versions))

    def snapshot(self) -> tuple[DataFrame, int]:
        """The current rows, unchanged by later appends, and the number of the last version they come from."""
        versions = self.live_versions()
        return self._rows(versions), max((v.number for v in versions), default=0)

    # -- writing -------------------------------------------------------------
    def create(self, df: DataFrame) -> Version:
        """Creates the table from ``df``; an existing table is an error.

        The marker of its first version, which makes the table exist, is written
        last, so a stopped creation leaves no table and can be tried again.
        """
        if self.exists():
            raise TableExists(f"table already exists at {self.root}")
        path = self.write(df)
        fs.write_text(self.spark, f"{self.root}/{SCHEMA_FILE}", df.schema.json(), overwrite=True)
        return self.commit(path, "base")

    def _new_folder(self) -> str:
        return fs.claim(self.spark, f"{self.root}/v={self._next_number():06d}")

    def write(self, df: DataFrame) -> str:
        """Writes ``df`` as a new, not yet visible version and returns its folder."""
        path = self._new_folder()
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, path: str, kind: str, label: str | None = None, through: int | None = None) -> Version:
        """Makes a version visible; a base replaces what came up to version ``through`` (by default, before it)."""
        number = int(path.rsplit("=", 1)[1])
        fs.write_text(self.spark, f"{path}/{MARKER}", json.dumps({"kind": kind, "label": label, "through": through or number}))
        return Version(number, kind, label, path, through or number)

    def check_schema(self, df: DataFrame) -> None:
        from strongbox.operators.audit import require_same_schema

        require_same_schema(df.schema, self.schema, what=self.root)

    def append(self, df: DataFrame, label: str | None = None) -> Version | None:
        """Appends ``df`` by column position after checking names and types.

        With a ``label`` already applied the append is skipped, which makes a
        restore that is run again continue where it stopped.
        """
        self.check_schema(df)
        if label is not None and label in self.labels():
            return None
        aligned = df.toDF(*self.schema.names)
        return self.commit(self.write(aligned), "delta", label)

    def append_counted(self, df: DataFrame, label: str) -> int:
        """Like :meth:`append`; returns the rows that this call appended."""
        version = self.append(df, label)
        return 0 if version is None else self.spark.read.schema(self.schema).parquet(version.path).count()

    def replace(self, df: DataFrame) -> str:
        """Writes a new complete version (for example a purge remainder), not yet visible."""
        self.check_schema(df)
        return self.write(df)

    def drop(self, through: int) -> bool:
        """Drops the table as it was at version ``through``; one that has changed since stays (False)."""
        if any(v.number > through for v in self.live_versions()):
            return False
        self.commit(self._new_folder(), "drop")
        return True

    # -- storage -------------------------------------------------------------
    def superseded(self) -> list[str]:
        """Folders of replaced versions and stopped writes, as far as this process made them.

        What other sessions left is not touched; the storage's own expiry rules
        can take it. No write to the table may be under way.
        """
        kept = {v.path for v in self.live_versions()} | {v.path for v in self.versions() if v.kind == "drop"}
        folders = (f"{self.root}/{n}" for n in fs.list_dirs(self.spark, self.root) if n.startswith("v="))
        return [f for f in folders if f not in kept and fs.made_here(f)]

    def remove_superseded(self, dry_run: bool = False) -> list[str]:
        """The files of :meth:`superseded` folders; they are deleted unless ``dry_run``.

        Frames read from the table before a purge can no longer be evaluated afterwards.
        """
        removed = []
        for folder in self.superseded():
            removed += fs.files_below(self.spark, folder)
            if not dry_run:
                fs.remove_own(self.spark, folder)
        return removed


class StoreSource:
    """A table source that reads working tables first and falls back to another source."""

    def __init__(self, tables: dict[str, VersionedTable], fallback=None):
        self.tables = tables
        self.fallback = fallback
        self.spark = next(iter(tables.values())).spark if tables else fallback.spark

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name].read()
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback.table(name)

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)


class FrozenSource:
    """Given rows for some tables, and another source for the rest."""

    def __init__(self, frames: dict[str, DataFrame], fallback):
        self.frames = frames
        self.fallback = fallback
        self.spark = fallback.spark

    def table(self, name: str) -> DataFrame:
        return self.frames[name] if name in self.frames else self.fallback.table(name)

    def __call__(self, name: str) -> DataFrame:
        return self.table(name)
