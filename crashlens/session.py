"""Session helpers: recommended settings and per-run folders in the cluster's shared storage.

Intermediate tables and checkpoints go under the shared folder that the cluster names
in ``spark.checkpoint.dir``; every run takes a fresh sub-folder there, so that runs
never overwrite each other and no cluster job writes to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload on a cluster: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.  Constraint
# propagation is off because the parsing expressions of cleaning are large: inferring
# constraints for a join of two parsed inputs can take minutes of optimizer time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def scale_settings(
    input_bytes: int,
    partition_bytes: int = 256 << 20,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Shuffle and split sizes for an input of ``input_bytes``.

    The initial shuffle partition count gives a shuffle as large as the input about
    ``partition_bytes`` per partition.  Adaptive execution then coalesces small
    shuffles toward the same advisory size.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "crashlens", **conf: str) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF`, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or set with ``setCheckpointDir``.

    Without either, a local session takes a temporary folder; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder and spark.conf.get("spark.master", "").partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))  # one machine shares all its folders
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"


def use_database(spark: SparkSession, name: str, location: str) -> str:
    """The database ``name``. Where the catalog lacks it, it is created in a fresh folder under ``location``."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{location}/{uuid.uuid4().hex[:12]}'")
    return name


def create_database(spark: SparkSession, location: str, prefix: str = "crashlens") -> str:
    """Create a database stored at ``location`` and return its name; managed tables live there."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
