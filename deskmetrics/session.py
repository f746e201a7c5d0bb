"""Session helpers for command-line runs and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "deskmetrics", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes.

    Timestamps are handled without zone, so the session zone is pinned to UTC
    only to make printed values predictable.  Adaptive execution re-plans
    joins and coalesces shuffle partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder.

    On a cluster the folder must be named (``spark.checkpoint.dir`` or
    ``sparkContext.setCheckpointDir``), since it has to be shared by all
    executors; a local-mode session without one gets a fresh temporary folder.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if spark.sparkContext.master.split("[")[0] == "local":
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deskmetrics-ck-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared folder "
        "(or call sparkContext.setCheckpointDir) before running this job")


def state_dir(spark: SparkSession, job: str) -> str:
    """The folder where ``job`` keeps its state between runs: under
    ``spark.deskmetrics.stateDir``, or a fresh one where that is not set."""
    root = spark.conf.get("spark.deskmetrics.stateDir", None)
    return f"{root.rstrip('/')}/{job}" if root else job_dir(spark, job)


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    import uuid
    return f"{require_checkpoint_dir(spark).rstrip('/')}/deskmetrics/{job}-{uuid.uuid4().hex}"
