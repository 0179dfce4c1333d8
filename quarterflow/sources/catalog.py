"""Object listings: file catalogs, the newest extract and published runs.

A listing is a DataFrame of ``object_key``, ``bucket``, ``last_modified`` and
``size_bytes`` (the shape of an object-store listing).  ``listing_from_path``
builds the same shape from a real directory tree with Spark's file source, so
every function here works on either.  Only single rows of metadata (the chosen
key, the chosen run stamp) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterflow.sources import fs

RAW_BUCKET = "raw"
PROCESSED_BUCKET = "processed"
TRIP_PREFIX = "trip_duration/"
RUNS_PREFIX = "trip_duration/quarterly_aggregates/"


class NoSnapshotError(RuntimeError):
    """No extract qualifies as the newest snapshot."""


class NoCompleteRunError(RuntimeError):
    """No published run carries its completion marker."""


def file_catalog(listing: DataFrame, bucket: str = RAW_BUCKET, prefix: str = TRIP_PREFIX) -> DataFrame:
    """Every file of ``bucket`` whose key starts with ``prefix``, at any depth.

    The prefix is compared exactly and case-sensitively (without a trailing '/'
    it also matches sibling keys).  Folder markers (keys ending in '/') are
    skipped; zero-byte files and names starting with '_' or '.' are kept.
    """
    return listing.where(
        (F.col("bucket") == bucket)
        & F.col("object_key").startswith(prefix)
        & ~F.col("object_key").endswith("/")
    ).select("object_key", "last_modified", "size_bytes")


def newest_first(catalog: DataFrame) -> DataFrame:
    """Catalog rows from the most recently modified, ties smallest key (byte order) first."""
    return catalog.orderBy(F.col("last_modified").desc(), F.col("object_key").asc())


def latest_snapshot(listing: DataFrame, bucket: str = RAW_BUCKET, prefix: str = TRIP_PREFIX) -> DataFrame:
    """The single most recently modified file under ``bucket``/``prefix``.

    The stamp inside a key does not matter, only its modification time.  Raises
    :class:`NoSnapshotError` naming the bucket and prefix when nothing qualifies.
    """
    top = newest_first(file_catalog(listing, bucket, prefix)).limit(1)
    if not top.take(1):
        raise NoSnapshotError(f"no snapshot file under bucket {bucket!r}, prefix {prefix!r}")
    return top


def latest_snapshot_key(listing: DataFrame, bucket: str = RAW_BUCKET, prefix: str = TRIP_PREFIX) -> str:
    """Key of the newest snapshot (one value to the driver, used as a pushed-down filter)."""
    rows = newest_first(file_catalog(listing, bucket, prefix)).select("object_key").take(1)
    if not rows:
        raise NoSnapshotError(f"no snapshot file under bucket {bucket!r}, prefix {prefix!r}")
    return rows[0]["object_key"]


def extract_times(listing: DataFrame, keys: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """The distinct ``object_key`` values of ``keys`` with their ``last_modified``, NULL where the listing lacks them."""
    listed = listing.where(F.col("bucket") == bucket).groupBy("object_key").agg(F.max("last_modified").alias("last_modified"))
    return keys.select("object_key").distinct().join(listed, "object_key", "left")


def extract_order(listing: DataFrame, keys: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Rank extracts (the distinct ``object_key`` values of ``keys``) in landing order.

    Order is ascending ``last_modified`` from the listing, ties smaller key
    first; extracts missing from the listing sort last.  Returns ``object_key``,
    ``last_modified``, ``extract_rank`` (1 = first landed) and ``prev_modified``,
    the latest known time among the extracts before it.  The input is the
    set of extracts, a handful of rows, so one ordered window is cheap.
    """
    extracts = keys.select("object_key").distinct()
    listed = listing.where(F.col("bucket") == bucket).select("object_key", "last_modified")
    ranked = extracts.join(listed, "object_key", "left")
    w = Window.orderBy(F.col("last_modified").asc_nulls_last(), F.col("object_key").asc())
    before = F.max("last_modified").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return ranked.withColumns({"extract_rank": F.row_number().over(w), "prev_modified": before})


def listing_from_path(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Listing of every file under a real directory ``root`` as an object listing.

    Keys are paths relative to ``root``.  Spark's file source hides names that
    start with '_' or '.', so the ``_SUCCESS`` markers of finished runs are added
    from the file system's own listing.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    base = root.rstrip("/") + "/"
    done = spark.createDataFrame(fs.markers(spark, root), "object_key string, ms long")
    files = files.select(
        F.regexp_replace(F.col("path"), r"^.*?" + _escape(base), "").alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
    ).union(done.select("object_key", F.timestamp_millis("ms"), F.lit(0).cast("long")))
    return files.select(
        "object_key",
        F.lit(bucket).alias("bucket"),
        "last_modified",
        "size_bytes",
        F.lit(None).cast("string").alias("etag"),
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def run_stamp(key: str = "object_key", prefix: str = RUNS_PREFIX) -> F.Column:
    """Stamp of the ``run=<stamp>`` directory directly under ``prefix`` (empty when none)."""
    return F.regexp_extract(F.col(key), "^" + _escape(prefix) + r"run=([^/]+)/", 1)


def published_runs(listing: DataFrame, bucket: str = PROCESSED_BUCKET, prefix: str = RUNS_PREFIX) -> DataFrame:
    """Per published run: stamp, completeness, data files, leftovers and bytes.

    * complete: the key ``<run>/_SUCCESS`` exists;
    * data files: keys not ending in '/', whose file name starts with neither
      '.' nor '_' and whose path has no ``_temporary`` segment;
    * leftovers: every other key of the run except its ``_SUCCESS`` marker,
      folder markers included;
    * bytes: all of the run's keys.
    """
    keys = listing.where((F.col("bucket") == bucket) & F.col("object_key").startswith(prefix))
    keys = keys.withColumn("run_stamp", run_stamp(prefix=prefix)).where(F.col("run_stamp") != "")
    # Key relative to the run directory: after "<prefix>run=<stamp>/".
    rel = F.col("object_key").substr(F.lit(len(prefix) + len("run=") + 2) + F.length("run_stamp"), F.lit(1 << 30))
    name = F.element_at(F.split(F.col("object_key"), "/"), -1)
    is_marker = rel == F.lit("_SUCCESS")
    is_data = (
        ~F.col("object_key").endswith("/")
        & ~name.startswith(".")
        & ~name.startswith("_")
        & ~F.concat(F.lit("/"), rel, F.lit("/")).contains("/_temporary/")
    )
    return keys.groupBy("run_stamp").agg(
        F.max(is_marker).alias("complete"),
        F.count_if(is_data).alias("data_files"),
        F.count_if(~is_data & ~is_marker).alias("leftovers"),
        F.sum("size_bytes").cast("long").alias("bytes"),
    )


def newest_complete_stamp(listing: DataFrame, bucket: str = PROCESSED_BUCKET, prefix: str = RUNS_PREFIX) -> str:
    """Stamp of the newest complete run (greatest stamp text); raises when none is complete."""
    runs = published_runs(listing, bucket, prefix).where(F.col("complete"))
    row = runs.agg(F.max("run_stamp").alias("s")).first()
    if row is None or row["s"] is None:
        raise NoCompleteRunError(f"no complete run under bucket {bucket!r}, prefix {prefix!r}")
    return row["s"]


def run_partitions(
    listing: DataFrame, stamp: str, bucket: str = PROCESSED_BUCKET, prefix: str = RUNS_PREFIX
) -> DataFrame:
    """Quarter partitions of run ``stamp`` holding data files: year, quarter, files, bytes.

    Only files directly inside ``year=<y>/quarter=<q>/`` whose name starts with
    neither '.' nor '_' count, so ``_temporary`` content and checksums are ignored.
    """
    pattern = "^" + _escape(f"{prefix}run={stamp}/") + r"year=(-?\d+)/quarter=(\d+)/([^/]+)$"
    files = listing.where((F.col("bucket") == bucket) & F.col("object_key").startswith(f"{prefix}run={stamp}/"))
    files = files.where(F.col("object_key").rlike(pattern)).withColumns(
        {
            "year": F.regexp_extract("object_key", pattern, 1).try_cast("int"),
            "quarter": F.regexp_extract("object_key", pattern, 2).try_cast("int"),
            "_name": F.regexp_extract("object_key", pattern, 3),
        }
    )
    files = files.where(~F.col("_name").startswith(".") & ~F.col("_name").startswith("_"))
    return files.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes")
    ).select(F.lit(stamp).alias("run_stamp"), "year", "quarter", "files", "bytes")


def storage_usage(listing: DataFrame) -> DataFrame:
    """Objects, bytes and newest modification per bucket and top-level prefix (markers skipped)."""
    files = listing.where(~F.col("object_key").endswith("/"))
    return files.groupBy("bucket", F.substring_index("object_key", "/", 1).alias("prefix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.max("last_modified").alias("newest"),
    )
