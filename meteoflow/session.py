"""Session settings and the shared work folder.

Jobs that write tables keep them under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster), one fresh sub-folder
per run, so that lineage can be cut with written tables and reruns never
collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution with
#: partition coalescing and skew-join splitting, and dynamic partition
#: overwrite so that a merge rewrites only the years it touches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


#: Settings read only when the Spark context starts: remove checkpoint files
#: once the DataFrames that wrote them are gone.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "meteoflow", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`STARTUP_CONF` and :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local temporary folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call sparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/meteoflow-{label}-{uuid.uuid4().hex[:12]}"
