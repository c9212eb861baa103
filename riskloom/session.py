"""Session settings and the shared work folder that jobs write their outputs under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast conversion of small
# aggregates, skew-join splitting of hot accounts, partition coalescing) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffle partitions are merged at run time up to about 128 MB; scans split files at the
    # same size. Large partitions are not split, so set spark.sql.shuffle.partitions to at least
    # the shuffled bytes over 128 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "riskloom",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI switched off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Every job that writes (processed copies, bundles, stream sinks and checkpoints) writes below
    this folder, so outputs survive the loss of any executor. On a cluster the folder must be
    set by whoever starts the session; only a local session falls back to a temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so its own temporary folder is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/riskloom/{job}-{uuid.uuid4().hex[:12]}"


#: Rows that one task of an iterative or wide step should hold.
ROWS_PER_TASK = 250_000


def spread(df, key: str | list[str], rows: int, per_task: int = ROWS_PER_TASK):
    """``df``, which has about ``rows`` rows, dealt by ``key`` so that no task gets many more than
    ``per_task`` of them. A frame of one such portion stays as it is; any other is shared by all cores.

    Adaptive execution merges shuffle partitions by their compressed size, which says little about what
    a task holds once rows are decoded and cached."""
    tasks = -(-rows // per_task)
    keys = [key] if isinstance(key, str) else key
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(tasks, cores), *keys) if tasks > 1 else df


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder and continue from the copy.

    Used where a result feeds several later steps (fitting, tuning, testing): they read one
    stable copy, and a lost executor costs a re-read instead of a recomputation."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/riskloom/checkpoints")
    return df.checkpoint(eager=True)


def stored_copy(df, job: str):
    """``df`` written once as Parquet below the shared folder, and read from there. Unlike a checkpoint
    it is compressed, and each later step reads only the columns it needs."""
    target = run_dir(df.sparkSession, job)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
