"""Spark session settings and the shared working folder.

Jobs that write (catalog tables, CSV exports, streaming sinks and their
checkpoints) put their output under the cluster's shared checkpoint folder,
`spark.checkpoint.dir`, so that every executor can reach it and a lost
executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the lending jobs are designed for. Adaptive execution re-plans
# joins from real sizes (broadcasting small sides), coalesces small shuffle
# partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task: input splits and shuffle partitions of this size fit
# comfortably in executor memory, and adaptive execution coalesces smaller ones.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Upper bound on shuffle partitions: beyond it the map-by-reduce block count
# costs more than the smaller partitions save.
MAX_SHUFFLE_PARTITIONS = 65_536


def sized_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a cluster of `total_cores` reading `input_bytes`.

    Input splits are 128 MB. The initial shuffle partition count covers the
    input at that size (at least two waves of tasks), capped at 65,536; the
    jobs shuffle narrow projections, so a partition holds far less than its
    share of the input. Adaptive execution then coalesces partitions that
    turn out small and splits skewed ones.
    """
    parts = min(MAX_SHUFFLE_PARTITIONS, max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * TARGET_PARTITION_BYTES),
    }


def build_session(master: str = "local[*]", app: str = "circula",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Reads `spark.checkpoint.dir` from the session. Where it is unset, a local
    session gets a private temporary folder; on a cluster that would be a
    different disk on every machine, so the call fails instead.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not (sc.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="circula-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A path for one run of a job under the shared folder; its writer creates it."""
    return f"{shared_dir(spark)}/circula/{name}-{uuid.uuid4().hex[:12]}"


# Independent jobs a multi-table job submits at once.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: list[Callable], workers: int = CONCURRENT_JOBS) -> list:
    """Run independent Spark jobs from a few threads of one session, keeping order.

    Each task submits its own jobs; the scheduler interleaves their stages, so
    a job over many small tables does not leave the cluster idle between them.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))
