"""Merge the staging table into the daily table.

Steps: reject the whole batch when a staged station is unknown; find the
partitions the batch touches (pairs of small integers); merge against only
those; replace only those; then empty staging.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from meteoflow.operators.merge import merge_daily, split_by_batch
from meteoflow.plans.store import TableStore, station_bucket


class UnknownStationError(ValueError):
    """Staged readings name stations missing from the station table.

    ``station_ids`` holds the first few of them; ``stations`` is the table of all.
    """

    def __init__(self, station_ids: list[str], stations: DataFrame | None = None):
        super().__init__(f"staged readings from unknown stations, such as {station_ids}")
        self.station_ids = station_ids
        self.stations = stations


@dataclass
class MergeOutcome:
    """Whether anything was merged, the years touched, and the rows added and updated."""

    merged: bool
    years: list[int]
    added: int = 0
    updated: int = 0


def unknown_stations(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct staged station ids that the station table lacks."""
    known = broadcast_if_small(stations.select("station_id").distinct())
    return staged.select("station_id").distinct().join(known, "station_id", "left_anti")


@dataclass
class BatchProfile:
    """What a merge needs to know of its batch.

    ``parts`` holds the partitions of the daily table that it touches (station buckets by
    year), ``last_seq`` its highest arrival number.
    """

    unknown_stations: list[str] = field(default_factory=list)
    parts: dict[int, list[int]] = field(default_factory=dict)
    rows: int = 0
    last_seq: int = 0

    @property
    def years(self) -> list[int]:
        return sorted(self.parts)

    def __add__(self, other: BatchProfile) -> BatchProfile:
        """The profile of both batches together."""
        parts = {y: sorted({*self.parts.get(y, []), *other.parts.get(y, [])}) for y in self.parts.keys() | other.parts.keys()}
        unknown = sorted({*self.unknown_stations, *other.unknown_stations})
        return BatchProfile(unknown, parts, self.rows + other.rows, max(self.last_seq, other.last_seq))


def touched_parts(buckets: int, where: Column | bool = True) -> Column:
    """Aggregate: the distinct ``(year, bucket)`` pairs of the daily partitions that readings touch."""
    return F.collect_set(F.when(F.lit(where) & F.col("obs_date").isNotNull(), F.struct(F.year("obs_date"), station_bucket(buckets))))


def parts_by_year(pairs: list[tuple[int, int]]) -> dict[int, list[int]]:
    parts: dict[int, list[int]] = {}
    for year, bucket in sorted(pairs):
        parts.setdefault(year, []).append(bucket)
    return parts


def profile_batch(staged: DataFrame, stations: DataFrame | None, buckets: int, max_unknown: int = 20) -> BatchProfile:
    """Unknown stations, touched partitions and size of a batch, in one aggregate.

    The station lookup is a size-checked broadcast (without ``stations`` none is unknown); the
    result holds at most ``max_unknown`` station ids and one pair per partition of the daily table.
    """
    known = F.lit(True)
    if stations is not None:
        ids = stations.select("station_id").distinct().withColumn("_known", known)
        staged, known = staged.join(broadcast_if_small(ids), "station_id", "left"), F.col("_known")
    row = staged.agg(
        F.slice(F.array_sort(F.collect_set(F.when(known.isNull(), F.col("station_id")))), 1, max_unknown).alias("unknown"),
        touched_parts(buckets).alias("parts"),
        F.count(F.lit(1)).alias("rows"),
        F.max("ingest_seq").alias("last_seq"),
    ).collect()[0]
    return BatchProfile(list(row.unknown), parts_by_year([tuple(p) for p in row.parts]), row.rows, row.last_seq or 0)


def merge_staged(
    store: TableStore,
    clock: dt.datetime,
    stations: DataFrame | None = None,
    staged: DataFrame | None = None,
    check_stations: bool = True,
    clear: bool | None = None,
    profile: BatchProfile | None = None,
    files: list[tuple] = (),
) -> MergeOutcome:
    """Merge staging (or ``staged``) into the store's daily table at ``clock``.

    Staging is emptied by the same step, unless ``staged`` is given; ``clear`` decides otherwise.
    Raises :class:`UnknownStationError`, writing nothing, when a staged station
    is unknown. An empty batch changes nothing. ``profile`` is that of everything that is
    merged, if the caller has it already: a partition that was merged but not read would lose
    its other rows. ``files`` are recorded as merged together with the batch. A merge that
    stopped halfway is finished first.
    """
    store.finish_merges()
    batch = staged if staged is not None else store.read_staging()
    if profile is None:
        known = (stations if stations is not None else store.read_stations()) if check_stations else None
        profile = profile_batch(batch, known, store.station_buckets)
    if check_stations and profile.unknown_stations:
        raise UnknownStationError(profile.unknown_stations, unknown_stations(batch, stations if stations is not None else store.read_stations()))
    if not profile.parts:
        return MergeOutcome(False, [])
    current = store.read_daily(profile.parts)
    others = None
    if profile.rows > DEFAULT_BROADCAST_ROWS:  # the merge shuffles the daily rows it is given
        current, others = split_by_batch(current, batch, profile.rows)
    merged = merge_daily(current, batch, clock, versioned=store.versioned, batch_size_hint=profile.rows, with_change=True)
    if others is not None:
        merged = merged.unionByName(others, allowMissingColumns=True)
    changed = store.replace_daily_parts(merged, clears_staging=staged is None if clear is None else clear, files=files)
    return MergeOutcome(True, profile.years, changed.get("added", 0), changed.get("updated", 0))
