"""Repair repeated keys of the daily table.

A correct merge writes each key once; a second writer may repeat keys. Only the
partitions that hold repeated keys are read in full and rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators.audits import duplicate_daily_keys
from meteoflow.plans.merging import parts_by_year, touched_parts
from meteoflow.plans.store import TableStore
from meteoflow.schemas import DAILY_KEY, MEASURES


def ranked_rows(daily: DataFrame) -> DataFrame:
    """``daily`` with ``place``: 1 for the row of its key to keep, higher for the others.

    The latest change wins, then the latest creation, then the largest measures in their order,
    with NULL below every number. Rows stay whole.
    """
    order = [F.desc_nulls_last(c) for c in ("modified_at", "created_at", *MEASURES.values())]
    return daily.withColumn("place", F.row_number().over(Window.partitionBy(*DAILY_KEY).orderBy(*order)))


def repair_daily(store: TableStore, run: str | None = None) -> str:
    """Keep one row of each daily key and write the others to ``removed/<run>``, whose path is returned.

    A rerun after a stop gives the same ``run``: what it removed before is written again, as a whole.
    """
    store.finish_merges()
    removed = store.path(f"removed/{run or uuid.uuid4().hex}")
    repeated = duplicate_daily_keys(store.read_daily())
    parts = parts_by_year([tuple(p) for p in repeated.agg(touched_parts(store.station_buckets).alias("parts")).collect()[0].parts])
    ranked = ranked_rows(store.read_daily(parts))
    ranked.where("place > 1").drop("place").write.mode("overwrite").parquet(removed)
    if parts:
        store.replace_daily_parts(ranked.where("place = 1").drop("place"))
    return removed
