"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.quantspark.output.dir"


def build_session(master: str | None = None, app_name: str = "quantspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this library expects.

    Adaptive execution stays on so joins against small dimension tables become
    broadcast joins only after their real size is known, and skewed shuffle
    partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder that holds the tables written by landing jobs.

    Uses ``spark.quantspark.output.dir`` when set, else a ``quantspark``
    folder inside the session's warehouse directory. On a cluster every executor
    must see it. A ``file:`` address does not tell whether it does, since shared
    storage is often mounted on all machines, so the session's setting counts.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quantspark"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that reliable ``checkpoint()`` calls write to.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset, a
    ``_checkpoints`` folder under the output root is used. On a cluster every
    executor must see it, so a machine-local folder is refused there.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = join_path(output_root(spark), "_checkpoints")
        if folder.startswith("file:") and not context.master.startswith("local"):
            raise ValueError(f"{folder} is local to each machine: set spark.checkpoint.dir, or "
                             f"{OUTPUT_DIR_CONF}, to a folder that all executors share")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
