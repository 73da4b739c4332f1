"""Reading tables, cutting lineage and splitting text, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongbox.session import fresh_dir

#: Upper-case ASCII letters become lower case; every other ASCII character but a-z and 0-9 becomes a space.
ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder and read back.

    Later steps read the stored rows, so a lost executor costs no recomputation
    of what came before.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Most documents sent to a Python worker at once. Spark's default of 10,000 suits short rows; with
#: texts of thousands of characters it fills the memory beside the heap.
DOCS_PER_BATCH = 500


def with_bytes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the text's UTF-8 bytes (NULL: empty), ready for Arrow batches, which become small in this session."""
    settings, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(settings.get(name)) <= DOCS_PER_BATCH:
        settings.set(name, str(DOCS_PER_BATCH))
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))


def small(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``size`` at once, so that a task copies few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Key column and texts, some rows at a time, of what ``with_bytes`` made."""
    for batch in small(batches):
        yield batch.column(0), batch.column(1).to_pylist()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(ALNUM).split()


def signed(value: int) -> int:
    """An unsigned 64-bit integer as Spark's signed bigint."""
    return value - (1 << 64) if value >> 63 else value
