"""Spark session settings and the shared folder for lineage cuts and stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition
# counts from runtime sizes (a join side is broadcast only when its measured
# size is under the threshold, otherwise a sort-merge join is used), skewed
# join partitions are split, and dates are read in UTC.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Input splits and post-shuffle partitions of about 256 MB: large enough that a 100 TB scan
    # is a few hundred thousand tasks, small enough to sort and aggregate in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows with whole files or long texts reach Python in batches of bounded size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "capitrack",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster leave ``master`` unset so the launcher decides; the shuffle
    partition count then stays at the cluster's setting unless given.  Set
    it to about the largest stage's shuffle bytes / 256 MB (adaptive
    execution coalesces smaller stages down to the advisory size).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, lineage cuts and stream checkpoints live below it so that
    they survive the loss of any executor.  The session's checkpoint folder
    is used when the setting itself is absent.  Raises when neither is set:
    a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
