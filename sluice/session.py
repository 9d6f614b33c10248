"""Spark session defaults and the shared working folder for streams and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, sink folders and lineage cuts live below it. On a local
    master with no setting, a private folder is created and registered, so tests
    and single-machine runs work; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the working root for one run of ``job``."""
    path = f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def settled(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and read back from a table in the folder that all executors share.

    Unlike a checkpoint, the table starts a plan of its own: loops don't drag along what the
    optimiser has inferred in earlier rounds, and its true size is known.
    """
    path = f"{work_root(rows.sparkSession)}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas-backed steps pickle its functions).

    On a cluster the package is expected on the executors' image. On a local
    master the package is zipped once per session into the working folder
    and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        _SHIPPED.add(app)
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(root.replace("file:", ""), f"pylib-{uuid.uuid4().hex[:8]}")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "sluice"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="sluice")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def size_shuffles(spark: SparkSession, paths: list[str], target_bytes: int = 128 * 1024 * 1024,
                  expansion: float = 3.0) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the inputs and return it.

    Compressed Parquet grows about ``expansion`` times in memory; the shuffle
    gets enough partitions that each holds about ``target_bytes`` at that size
    (never fewer than the cores), and adaptive execution coalesces the small
    stages. Sizes come from the file system, not from reading the data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, int(total * expansion // target_bytes) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return partitions
