"""Session helpers shared by every job.

All timestamps are UTC instants; calendar fields (date, hour, weekday) are taken in UTC, so jobs
pin the session time zone. Lineage is cut with ``checkpoint()`` into the cluster's shared
``spark.checkpoint.dir``; a local default is only set when the session has none (tests).
"""

from __future__ import annotations

import os
import tempfile
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RELEASE_SECONDS = 3.0


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so calendar fields are UTC fields."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is created and registered; on a cluster that is an error,
    since executors don't see the driver's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    local = tempfile.mkdtemp(prefix="aerolens-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own intermediate tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/aerolens-{name}-{os.getpid()}-{os.urandom(4).hex()}"
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a job's own intermediate table into the shared checkpoint folder and read it back.

    What follows starts from files that outlive any executor, and is never computed twice.
    """
    return written(df, work_dir(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """The table written to a new folder and read back from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles that nothing refers to any more.

    It does so when the driver's JVM collects the objects that stand for them, which a large heap puts off for long.
    """
    spark.sparkContext._jvm.java.lang.System.gc()


@contextmanager
def releasing_shuffles(spark: SparkSession, every: float = RELEASE_SECONDS) -> Iterator[None]:
    """Release shuffles again and again while one long call, such as fitting a forest, runs job after job.

    Where that takes long, because the driver's heap is full, it is done less often: for at most a twentieth of the time.
    """
    done = threading.Event()

    def work() -> None:
        pause = every
        while not done.wait(pause):
            begun = time.monotonic()
            release_shuffles(spark)
            pause = max(every, 19 * (time.monotonic() - begun))

    thread = threading.Thread(target=work, daemon=True)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


def local_session(app: str = "aerolens", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the package expects (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors (Python workers) once per application.

    The package is zipped in memory, written into the shared checkpoint folder through Hadoop's
    FileSystem and registered with ``addPyFile``.
    """
    with _SHIPPING:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _ship(spark)
            _SHIPPED.add(spark.sparkContext.applicationId)


def _ship(spark: SparkSession) -> None:
    import io
    import zipfile

    sc = spark.sparkContext
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = work_dir(spark, "pyfiles") + "/aerolens.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target)
