"""Session set-up and the shared working folder.

All timestamps in the ledger are UTC instants, so every job pins the session time
zone to UTC before deriving calendar days. Intermediate tables that must survive
executor loss (checkpoints, sink targets, stream state) go under the folder the
cluster names in ``spark.checkpoint.dir``; a private folder is only created when
the session runs in local mode and the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC days, adaptive execution)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    return spark


def build_session(master: str = "local[*]", app: str = "fundcast", shuffle_partitions: int = 8) -> SparkSession:
    """Create a session for local runs and tests; clusters pass their own builder."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session is local,
    a fresh private folder is created, which later calls of the same application
    share. On a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = _local_roots.get(spark.sparkContext.applicationId) or tempfile.mkdtemp(prefix="fundcast-")
        _local_roots[spark.sparkContext.applicationId] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return os.path.join(work_root(spark), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables (daily series, coefficients) that several
    later steps read, so the large scan behind them runs once and a lost
    executor does not send the job back to the ledger.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for ``job`` over the tables in ``data_dir``.

    Reruns over the same tables reuse (and replace) it; different table folders
    never share one.
    """
    import hashlib

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return work_path(spark, job, tag)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
