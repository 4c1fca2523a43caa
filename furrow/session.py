"""Spark session defaults and the shared work folder used to cut lineage.

Intermediate tables (the mart snapshot, the feature matrix, out-of-fold predictions) are written as
Parquet under the folder that the cluster names in ``spark.checkpoint.dir``.  That folder is shared
storage on a cluster, so a lost executor never loses a materialised intermediate.  Only a local master
without that setting gets a folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOCK = threading.Lock()
_SNAPSHOTS: dict[tuple[int, str], tuple] = {}
_STORED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "furrow",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the library is tuned for (AQE on, UTC, no UI).

    ``driver_memory`` only takes effect when this call starts the JVM; in local mode the driver
    JVM also runs the tasks, and Spark's 1 GB default is too small for concurrent model fits.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediates.

    Reads ``spark.checkpoint.dir``, or the folder given to ``setCheckpointDir``.  When neither is set, a local
    master gets a fresh folder of its own; on a cluster this is an error, since executors don't share local disks.
    """
    with _LOCK:
        context = spark.sparkContext
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            folder = context._jsc.sc().getCheckpointDir()
            path = folder.get() if folder.isDefined() else None
        if not path:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            path = tempfile.mkdtemp(prefix="furrow-work-")
            context.setCheckpointDir(path)
        return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared work folder and return a scan of it.

    For intermediates that are read more than once: lineage ends at the written files, which survive a lost
    executor, and later readers load only the columns they use.  The shuffle files of the write are removed when it
    ends, so a chain of stored steps needs the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    with _LOCK:
        _STORED.add(path.rsplit("/", 1)[1])
    return spark.read.schema(df.schema).parquet(path)


def removed(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more; others are left alone."""
    spark = df.sparkSession
    with _LOCK:
        names = {file.split("/")[-2] for file in df.inputFiles()} & _STORED
        _STORED.difference_update(names)
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of a set of inputs: path, size and modification time of each, read from the file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for p in sorted(paths):
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        if fs.exists(jpath):
            status = fs.getFileStatus(jpath)
            summary = fs.getContentSummary(jpath)
            h.update(f"{p}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
        else:
            h.update(f"{p}|missing".encode())
    return h.hexdigest()[:16]


def materialize(spark: SparkSession, df, name: str, inputs: list[str], version: str = "1",
                month_of: str | None = None) -> DataFrame:
    """Write ``df`` once per identity of its inputs and return a scan of the written table.

    ``df`` is a DataFrame or a function returning one; a function is only called when no snapshot
    exists yet, which matters for results whose construction runs jobs (model fits).  Later calls
    in the same session with unchanged inputs read the snapshot instead of recomputing.  The
    snapshot lives in the shared work folder, so it survives executor loss.  With ``month_of``, a date
    column, the table is partitioned by that date's month.
    """
    key = f"{name}-{version}-{_fingerprint(spark, inputs)}"
    cache_key = (id(spark), key)
    with _LOCK:
        found = _SNAPSHOTS.get(cache_key)
    if found is None:
        path = f"{work_dir(spark)}/{key}-{uuid.uuid4().hex[:12]}"
        built = df() if callable(df) else df
        if month_of is None:
            built.write.parquet(path)
        else:  # sorted, so that each task has one file open at a time
            built.withColumn("month_start", F.trunc(month_of, "month")).sortWithinPartitions("month_start") \
                .write.partitionBy("month_start").parquet(path)
        found = path, built.schema
        with _LOCK:
            _SNAPSHOTS[cache_key] = found
    path, schema = found
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint(eager=True)`` into the shared work folder, which is registered first if needed."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
