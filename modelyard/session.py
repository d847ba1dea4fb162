"""Session settings and the shared folder that jobs write to.

Jobs that must persist a table (split files, cleaned tables, fitted models) write
under the folder named by ``spark.checkpoint.dir``, the shared storage the cluster
uses for checkpoints.  On a cluster that setting must point at shared storage;
only a ``local[...]`` session without it gets a private temporary folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this library expects; a cluster configuration may refine them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "modelyard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``shuffle_partitions`` is for local sessions; a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local["):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, taken from the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it is
    unset in a local session, a fresh temporary folder is created and registered;
    on a cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs")
    folder = tempfile.mkdtemp(prefix="modelyard-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def output_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the shared folder; ``fresh`` adds a unique run folder."""
    segments = [shared_dir(spark), "modelyard", *parts]
    if fresh:
        segments.append(uuid.uuid4().hex[:12])
    return "/".join(segments)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded copy.

    A reliable checkpoint survives executor loss, unlike a local checkpoint, and
    fixes non-deterministic expressions so that later passes see the same rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of results that are no longer in use.

    Spark does so only when the driver collects its garbage, which can take longer than a job
    with many passes needs to fill the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
