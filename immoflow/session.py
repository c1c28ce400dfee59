"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution with skew handling,
# streaming state kept in RocksDB (link and card-id state never expires, so it
# must not live on the JVM heap), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "immoflow",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for the listing jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                               or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or exports place them under this
    folder, so that every executor sees the same files. A single-machine
    session (``local`` master) without the setting gets a new folder under
    the system temporary folder; any other session must name one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="immoflow-"))
        value = spark.sparkContext.getCheckpointDir()
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by the cluster"
        )
    if value and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/immoflow/{purpose}/{uuid.uuid4().hex}"
