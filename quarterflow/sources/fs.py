"""File-system metadata operations through Hadoop's FileSystem API.

Spark's file sources hide names starting with '_' or '.', so completion
markers and run directories are inspected here.  Only names and flags cross
to the driver, never data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def lengths(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Bytes of each file of ``paths`` that exists, from one listing per folder."""
    folders: dict[str, dict[str, str]] = {}
    for path in paths:
        folder, _, name = path.rpartition("/")
        folders.setdefault(folder, {})[name] = path
    found = {}
    for folder, names in folders.items():
        fs, p = _path(spark, folder or "/")
        for status in fs.listStatus(p) if fs.exists(p) else []:
            name = str(status.getPath().getName())
            if name in names:
                found[names[name]] = int(status.getLen())
    return found


def markers(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Path below ``root`` and modification time (ms) of every completion marker, however deep."""
    fs, base = _path(spark, root)
    below = len(str(fs.makeQualified(base).toUri().getPath()).rstrip("/")) + 1
    found, level = [], root.rstrip("/")
    while True:
        for status in fs.globStatus(_path(spark, f"{level}/{SUCCESS_MARKER}")[1]) or []:
            found.append((str(status.getPath().toUri().getPath())[below:], int(status.getModificationTime())))
        level += "/*"
        if not fs.globStatus(_path(spark, level)[1]):
            return found


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small file (a marker or a header-only CSV)."""
    fs, p = _path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """A directory written by a committed job carries its ``_SUCCESS`` marker."""
    return exists(spark, f"{directory.rstrip('/')}/{SUCCESS_MARKER}")


def complete_subdirs(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Values ``v`` of the ``<prefix>=<v>`` directories under ``root`` that are complete, ascending."""
    out = []
    for name in list_names(spark, root):
        if name.startswith(prefix + "=") and is_complete(spark, f"{root.rstrip('/')}/{name}"):
            out.append(name[len(prefix) + 1 :])
    return sorted(out)


def numbered_subdirs(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of every ``<prefix>=<n>`` directory under ``root``, complete or not, ascending."""
    out = []
    for name in list_names(spark, root):
        if name.startswith(prefix + "=") and name[len(prefix) + 1 :].isdigit():
            out.append(int(name[len(prefix) + 1 :]))
    return sorted(out)


def complete_attempt(spark: SparkSession, directory: str) -> str | None:
    """Path of the first complete ``attempt=<id>`` directory under ``directory``, if any.

    Writers that may be retried never replace a directory: each attempt writes
    its own, and readers take a complete one.
    """
    for name in list_names(spark, directory):
        path = f"{directory.rstrip('/')}/{name}"
        if name.startswith("attempt=") and is_complete(spark, path):
            return path
    return None
