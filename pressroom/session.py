"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "pressroom", **extra: str) -> SparkSession:
    """A local session tuned for small inputs (tests, samples, the CLI).

    It gets a fresh checkpoint folder unless ``extra`` names one.  Cluster
    deployments should build their own session; every job in this package
    only relies on the settings a cluster already has.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config(CHECKPOINT_KEY, extra.pop(CHECKPOINT_KEY, None) or tempfile.mkdtemp(prefix="pressroom-"))
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the session's ``spark.checkpoint.dir``, which every executor must be
    able to reach.  A session without one is an error: a folder on the
    driver's own disk would be invisible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    root = work_root(spark)
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, job: str, path: str) -> str:
    """The folder under the work root that all runs of ``job`` over the input ``path`` share."""
    return f"{work_root(spark)}/{job}/{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used before a DataFrame is read by several passes (model fits,
    iterations): every pass then starts from the written rows instead of
    recomputing the whole lineage, and a lost executor costs no recompute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the work root and read it back.

    Like :func:`checkpointed`, this cuts the lineage, but the copy is
    compressed and later passes read only the columns they use.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
