"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings that make the jobs scale: adaptive execution re-plans
# joins from real shuffle sizes, splits skewed join partitions (one customer
# can own a large share of all sales) and merges small shuffle partitions.
# Broadcasts are left to Spark's size check (autoBroadcastJoinThreshold),
# which measures a side before broadcasting it and falls back to a
# sort-merge join beyond the limit.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to a session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Target size of one shuffle partition when sizing shuffles from the input.
SHUFFLE_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files below ``folder``, from the file system's
    metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def size_shuffles(spark: SparkSession, total_bytes: int) -> int:
    """Start every shuffle with enough partitions for ``total_bytes`` of
    input at about 128 MiB each, never fewer than the session's
    ``spark.sql.shuffle.partitions``. Adaptive execution then merges the
    partitions a smaller stage does not need, so small jobs stay small,
    while a 100 TB join or aggregation is not squeezed into a few hundred
    spilling tasks. Returns the partition count set."""
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    wanted = -(-total_bytes // SHUFFLE_PARTITION_BYTES)
    count = max(floor, wanted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(count))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_PARTITION_BYTES))
    return count


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, exports and streaming progress are written below it, so every
    executor (and a restarted job) sees the same files. The setting must
    be present; the library never falls back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return value.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerline/{kind}-{uuid.uuid4().hex[:12]}"
