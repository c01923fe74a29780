"""Spark session helpers and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "cabspark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced
    or split (skewed joins) at run time from measured sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job scratch data.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a private temporary folder;
    a cluster session without it is refused, since executors on other
    machines could not see a machine-local folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions expose configuration only.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="cabspark-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint root for job outputs and state.

    With ``unique=True`` a fresh sub-folder name is appended, for outputs
    that must never overwrite an earlier run.
    """
    segments = [checkpoint_root(spark), "cabspark", *parts]
    if unique:
        segments.append(uuid.uuid4().hex[:12])
    return "/".join(s.strip("/") if i else s.rstrip("/") for i, s in enumerate(segments))


def feed_key(data_dir: str) -> str:
    """A short name for a data folder, for stores that belong to one feed."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
