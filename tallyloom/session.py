"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def build_session(app_name: str = "tallyloom", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so joins pick broadcast or sort-merge from runtime sizes, skewed
    join partitions are split, and small shuffle partitions are coalesced.
    Timestamps are handled in UTC. Streaming state uses RocksDB so large key
    sets (every distinct word ever seen) spill to local disk instead of heap,
    and checkpoints only the changes of each batch.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
               .config(ROCKSDB_CHANGELOG, "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, as a URI or path.

    Jobs that must cut lineage or keep stream state write below this folder,
    which on a cluster is shared storage visible to every executor. Raises if
    the session has none, rather than falling back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir() with a shared path")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tallyloom/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_confs(spark: SparkSession, confs: dict[str, str]):
    """Temporarily set session settings (restored on exit)."""
    old = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def rocksdb_state(spark: SparkSession):
    """Create new stream checkpoints with RocksDB state and changelog checkpoints.

    The choice is recorded in the checkpoint, so a restarted query keeps it.
    """
    return session_confs(spark, {"spark.sql.streaming.stateStore.providerClass":
                                 ROCKSDB_PROVIDER, ROCKSDB_CHANGELOG: "true"})


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Temporarily set ``spark.sql.shuffle.partitions`` (restored on exit).

    A streaming aggregate fixes its state partition count from this setting
    when its checkpoint is first created, so stream jobs start inside this
    context to choose the state layout explicitly.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
