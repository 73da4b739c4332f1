"""Small file-system operations on any Hadoop-compatible store (local, HDFS, S3A).

Only metadata and marker files pass through here; table data is always read
and written by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


_MADE: set[str] = set()


def claim(spark: SparkSession, path: str) -> str:
    """Notes that this process is about to make the folder ``path``, which must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(path)
    _MADE.add(path)
    return path


def made_here(path: str) -> bool:
    return path in _MADE


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this process made (see :func:`claim`); any other is refused."""
    if path not in _MADE:
        raise PermissionError(f"{path} was not made by this process")
    p, fs = _path(spark, path)
    fs.delete(p, True)
    _MADE.discard(path)


def files_below(spark: SparkSession, path: str) -> dict[str, int]:
    """Every file in and below ``path`` with its size in bytes; empty when it does not exist."""
    p, fs = _path(spark, path)
    found = {}
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found[status.getPath().toString()] = status.getLen()
    return found


def move(spark: SparkSession, source: str, target: str) -> None:
    """Renames a file inside one store; an existing target is an error."""
    (p, fs), (q, _) = _path(spark, source), _path(spark, target)
    if fs.exists(q) or not fs.rename(p, q):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Writes a small text file; without ``overwrite`` an existing file is an error."""
    p, fs = _path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
