"""Session-level helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path every
    executor can reach).  Only a local-mode session without the setting gets
    a fresh temporary folder, as in tests and single-machine runs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    local = tempfile.mkdtemp(prefix="metroflow-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing output folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return the stored table, for results that later steps use several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives ``stage(df, table)``, which stores a result for later steps; all of them are removed at the end.

    Whatever is to outlive them has to be computed from them and stored
    elsewhere before.  They lie in one new shared folder.
    """
    root = fresh_dir(spark, name)

    def stage(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{root}/{table}")
        return spark.read.schema(df.schema).parquet(f"{root}/{table}")

    try:
        yield stage
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # one store per partition: reserve no disk ahead
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk rather than in memory; the session's settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def configure_for_scale(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Size shuffles and scans for an input of ``input_bytes`` and let AQE refine at run time.

    Sets the shuffle partition count to about one partition per
    ``partition_bytes`` of input (never fewer than the cluster's cores), the
    same target for scan splits and AQE's advisory size, and turns on AQE's
    partition coalescing and skew-join splitting, so a key holding a large
    share of the rows is split across tasks.  Returns the settings applied.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(max(cores, -(-input_bytes // partition_bytes))),
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
