"""Session helpers: a tuned local session for tests and tools, and output folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "shelfline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory; only when none is configured
    (local tests) does it fall back to the SQL warehouse directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """Folder where a job run over the tables at ``root`` writes its outputs.

    ``spark.shelfline.output.dir`` wins when set; otherwise outputs go below
    the shared folder, one subfolder per input location, named by its whole
    path, so that runs over different inputs never overwrite each other.
    """
    base = spark.conf.get("spark.shelfline.output.dir", None)
    if not base:
        base = shared_dir(spark) + "/shelfline-output"
    whole = root.rstrip("/")
    tag = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in whole.rsplit("/", 1)[-1])
    return f"{base.rstrip('/')}/{tag}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}/{job}"


def materialize(df):
    """Reliably checkpoint ``df`` into the shared folder and return the checkpointed frame.

    The frame is persisted first: an eager checkpoint otherwise computes the
    plan twice (once to count, once to write).  The checkpoint survives the
    loss of executors and cuts the lineage for the jobs that reuse the result.
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
