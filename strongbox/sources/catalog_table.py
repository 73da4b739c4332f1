"""Appending to tables of the session catalog that other programs write to as well.

Such a table has no place for labels, and an append may stop half-way. Rows are
therefore first written to a hidden folder inside the table's location, in its
format, and then published by moving their files next to the table's own. A log
outside the table notes which folder belongs to which label, and which appends
are finished. An append that is tried again publishes only the files that are
left, so rows are neither lost nor repeated wherever it stopped.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strongbox.operators.audit import require_same_schema
from strongbox.sources import fs


class CatalogTable:
    """An unpartitioned file table of the session catalog; ``log`` is a folder that outlives the job."""

    def __init__(self, spark: SparkSession, name: str, log: str):
        self.spark = spark
        self.name = name
        self.log = log.rstrip("/")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @property
    def schema(self) -> T.StructType:
        return self.spark.table(self.name).schema

    def read(self) -> DataFrame:
        """The table's current rows, those of other programs included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def check_schema(self, df: DataFrame) -> None:
        require_same_schema(df.schema, self.schema, what=self.name)

    def _details(self) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        if any(r["col_name"] == "# Partition Information" for r in rows):
            raise ValueError(f"{self.name} is partitioned")
        return {r["col_name"]: r["data_type"] for r in rows}

    def _entry(self, label: str) -> str:
        return f"{self.log}/{hashlib.sha256(f'{self.name}:{label}'.encode()).hexdigest()[:32]}"

    def appended(self, label: str) -> int | None:
        """Rows of a finished append, over all its attempts; None if it is not finished."""
        entry = f"{self._entry(label)}/finished.json"
        return json.loads(fs.read_text(self.spark, entry))["n_rows"] if fs.exists(self.spark, entry) else None

    def publish(self, folder: str, location: str) -> None:
        """Moves the folder's data files into the table."""
        for path in sorted(fs.files_below(self.spark, folder)):
            name = path.rsplit("/", 1)[1]
            if not name.startswith(("_", ".")):
                fs.move(self.spark, path, f"{location}/{name}")

    def append(self, df: DataFrame, label: str) -> None:
        """Appends ``df`` by column position, once per label, after checking names and types."""
        self.check_schema(df)
        if self.appended(label) is not None:
            return
        details, entry = self._details(), self._entry(label)
        location, kind = details["Location"].rstrip("/"), details["Provider"]
        if not fs.exists(self.spark, f"{entry}/written.json"):
            folder = f"_restored-{uuid.uuid4().hex}"
            df.toDF(*self.schema.names).write.format(kind).save(f"{location}/{folder}")
            n_rows = self.spark.read.format(kind).schema(self.schema).load(f"{location}/{folder}").count()
            fs.write_text(self.spark, f"{entry}/written.json", json.dumps({"folder": folder, "n_rows": n_rows}))
        written = json.loads(fs.read_text(self.spark, f"{entry}/written.json"))
        self.publish(f"{location}/{written['folder']}", location)
        fs.write_text(self.spark, f"{entry}/finished.json", json.dumps({"n_rows": written["n_rows"]}))
        self.spark.catalog.refreshTable(self.name)

    def append_counted(self, df: DataFrame, label: str) -> int:
        """Like :meth:`append`; returns the rows of the append if this call finished it."""
        if self.appended(label) is not None:
            return 0
        self.append(df, label)
        return self.appended(label)
