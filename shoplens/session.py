"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for all time arithmetic and rendering,
# adaptive execution for runtime re-planning of shuffles and skewed joins.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One watermark per micro-batch, for late rows and closed windows alike. With
    # room for several stateful steps, late rows would be judged one batch behind.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_CONF to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "shoplens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and durable tables.

    Read from `spark.checkpoint.dir`, which a cluster points at storage every
    executor can reach. Raises when unset, so no job falls back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return str(root).rstrip("/")


def _located(spark: SparkSession, path: str):
    """(file system, path) of a location, on whatever storage it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, target = _located(spark, path)
    return files.exists(target)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what a folder holds; nothing if it doesn't exist."""
    files, target = _located(spark, path)
    return [entry.getPath().toString() for entry in files.listStatus(target)] if files.exists(target) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    files, target = _located(spark, path)
    files.delete(target, True)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Durable folder of one job over one input: results, checkpoints, state.

    Keyed by the job name and a digest of the input location, so reruns over
    the same input reuse (and resume from) the same folder while jobs over
    other inputs never mix with it. A streaming job names its storage layout
    in `job` (for example 'name/panes'), so a job whose layout changes never
    resumes from a checkpoint of another layout.
    """
    import hashlib

    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shoplens/{job}/{digest}"

