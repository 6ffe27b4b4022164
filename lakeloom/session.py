"""Session helpers: settings the library relies on and where it writes.

Jobs that publish tables or cut lineage write below a *work root*. On a
cluster that is the shared folder named by ``spark.checkpoint.dir`` (or an
explicit ``lakeloom.warehouse.dir``); only when neither is set, as in local
tests, a fresh temporary folder is created and recorded in the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "lakeloom.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lakeloom") -> SparkSession:
    """A session with the settings this library is written for.

    AQE re-plans joins and coalesces partitions at runtime, skew-join
    splitting handles hot keys, the UI stays off, and the session zone is
    UTC because every date derived from a timestamp is a UTC date.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; all calendar logic here assumes it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for published tables and lineage cuts.

    Uses ``lakeloom.warehouse.dir`` when set, else a ``lakeloom`` folder
    below ``spark.checkpoint.dir``. If both are unset (local runs) a new
    temporary folder becomes the checkpoint dir of this session.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        ckpt = tempfile.mkdtemp(prefix="lakeloom-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, ckpt)
        spark.sparkContext.setCheckpointDir(ckpt)
    root = ckpt.rstrip("/") + "/lakeloom"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, so writes never collide or overwrite inputs."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: reuse the cluster's folder or set one."""
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    target = conf_dir or (work_root(spark) + "/_rdd_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return target
