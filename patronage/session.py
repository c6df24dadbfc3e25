"""Session construction and the shared storage locations jobs write to.

Jobs that cut lineage or persist result tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private temporary folder, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Result tables go here when set; otherwise under the checkpoint folder.
OUTPUT_DIR_CONF = "spark.patronage.output.dir"


def build_session(master: str = "local[*]", app_name: str = "patronage",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI.  In
    local mode the driver holds every executor thread, so it gets the
    memory."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's result tables: the configured output folder, or a
    sub-folder of the checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark).rstrip("/")
        base = ckpt.rsplit("/", 1)[0] + "/patronage-tables" if "/" in ckpt else ckpt + "-tables"
    return "/".join([base.rstrip("/"), *parts])


def dataset_tag(root: str) -> str:
    """Short stable name for an input folder, so results of different inputs
    never overwrite each other."""
    name = root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(root.encode()).hexdigest()[:8]
    return f"{name}-{digest}"


def input_fingerprint(spark: SparkSession, root: str, tables: list[str],
                      settings: str = "") -> str:
    """Short digest of the settings and of the input files' sizes and
    modification times, so a stored stage result is reused only for the same
    settings and unchanged inputs."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = [settings]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path):
            parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:12]


def stage_exists(spark: SparkSession, path: str) -> bool:
    """True when a stage result was written completely (_SUCCESS present)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def checkpointed(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a result must not change on recomputation (sampled range
    bounds, partition-position ids) and to keep long plans short.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
