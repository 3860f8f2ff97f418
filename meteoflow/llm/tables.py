"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoflow.session import new_run_dir


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: lost executors cost no recomputation of what came before.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
