"""Deduplication, pivot and merge of staged readings into the daily table.

Rules of the merge:

* The daily key is (station_id, obs_date, obs_minute); a NULL time is a time
  of its own and matches NULL.
* Per key and element the staged reading with the highest ``ingest_seq``
  wins, whatever its value or flags (a NULL value can win).
* A batch key that the daily table lacks adds one row with four NULL
  measures, whatever its elements.
* A winner of TMAX, TMIN, PRCP or SNOW replaces that measure in every daily
  row with the key, even with NULL; absent elements keep their values.
* New rows get ``created_at = modified_at = clock``; rows receiving any of
  the four measures get ``modified_at = clock``; other rows keep their stamps.

The pivot is one hash aggregate with ``max_by`` per element, which keeps
"absent" (no reading) apart from "present with NULL value". The merge joins
the pivoted batch to the daily rows with null-safe keys and adds the batch
keys the daily side lacks with an anti join: a batch below a size bound is
broadcast so the daily side is never shuffled; a larger batch uses shuffled
left and anti joins, which adaptive execution can split on skewed keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.clock import wall_clock
from meteoflow.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, null_safe_on
from meteoflow.schemas import DAILY_COLUMNS, DAILY_KEY, MEASURES, STAGED_COLUMNS

WIDE_COLUMNS = DAILY_KEY + list(MEASURES.values()) + [f"has_{m}" for m in MEASURES.values()]
#: Most bits that tell which daily rows a batch may touch (some 200 MB when broadcast).
_MOST_BITS = 1 << 28


def latest_observations(staged: DataFrame) -> DataFrame:
    """The whole staged row with the highest ``ingest_seq`` per key and element.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated readings are dropped on the map side.
    """
    w = Window.partitionBy(*DAILY_KEY, "element").orderBy(F.col("ingest_seq").desc())
    return (
        staged.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*STAGED_COLUMNS)
    )


def widen_observations(staged: DataFrame, with_seq: bool = False) -> DataFrame:
    """One row per batch key with each measure's newest value and a presence flag.

    ``x`` is the value of element X's reading with the highest ``ingest_seq``
    (NULL when absent or when that value is NULL); ``has_x`` is true when the
    key has a reading of X. With ``with_seq`` the winning ``x_seq`` is kept.
    Readings of other elements only make the key appear.
    """
    aggs: list[Column] = []
    for element, m in MEASURES.items():
        seq = F.when(F.col("element") == F.lit(element), F.col("ingest_seq"))
        aggs.append(F.max_by("value", seq).alias(m))
        aggs.append(F.max(seq).alias(f"{m}_seq"))
    wide = staged.groupBy(*DAILY_KEY).agg(*aggs)
    flags = [F.col(f"{m}_seq").isNotNull().alias(f"has_{m}") for m in MEASURES.values()]
    seqs = [f"{m}_seq" for m in MEASURES.values()] if with_seq else []
    return wide.select(*DAILY_KEY, *MEASURES.values(), *flags, *seqs)


def touched_years(staged: DataFrame) -> list[int]:
    """Distinct years of the staged dates (one small aggregate; at most a few hundred values)."""
    rows = staged.select(F.year("obs_date").alias("y")).distinct().collect()
    return sorted(r.y for r in rows if r.y is not None)


def in_touched_years(daily: DataFrame, staged: DataFrame) -> DataFrame:
    """The daily rows a batch can touch, by a filter on ``year`` that skips the other partitions."""
    return daily.where(F.col("year").isin(touched_years(staged)) | F.col("year").isNull())


def new_daily_keys(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct batch keys (any element) that no daily row has; NULL time matches NULL.

    Daily rows are first cut to the keys of the batch, so what is shuffled
    never exceeds the batch when its keys are few enough to broadcast.
    """
    keys = staged.select(*DAILY_KEY).distinct()
    asked = broadcast_if_small(_prefixed(keys, "b_"))
    stored = daily.select(*DAILY_KEY)
    seen = stored.join(asked, _key_match(stored, asked), "left_semi").distinct()
    return keys.join(seen, null_safe_on(keys, seen, DAILY_KEY), "left_anti")


def _clock(clock: dt.datetime | Column) -> Column:
    return wall_clock(clock)


def _any_measure(prefix: str = "has_") -> Column:
    cond = None
    for m in MEASURES.values():
        c = F.col(f"{prefix}{m}")
        cond = c if cond is None else (cond | c)
    return cond


def apply_measures(daily: DataFrame, staged: DataFrame, clock: dt.datetime | Column, batch_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Existing daily rows that the batch updates, with their new measures and stamp.

    Repeated daily keys give one row each; keys only in the batch are not shown.
    """
    wide = widen_observations(staged).filter(_any_measure())
    b = _prefixed(wide, "b_")
    joined = daily.join(broadcast_if_small(b, batch_rows), _key_match(daily, b), "inner")
    measures = [
        F.when(F.col(f"b_has_{m}"), F.col(f"b_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES.values()
    ]
    return joined.select(
        "station_id", "obs_date", "obs_minute", *measures, "created_at", _clock(clock).alias("modified_at"), "year"
    )


def merge_daily(
    daily: DataFrame,
    staged: DataFrame,
    clock: dt.datetime | Column,
    versioned: bool = False,
    batch_rows: int = DEFAULT_BROADCAST_ROWS,
    batch_size_hint: int | None = None,
    with_change: bool = False,
) -> DataFrame:
    """The daily rows after merging one staged batch (see the module rules).

    ``daily`` holds the rows the batch can touch (in practice the years the
    batch covers). With ``versioned`` the daily rows carry ``x_seq`` columns,
    a measure is replaced only by a reading with a higher arrival number, and
    the output keeps the updated ``x_seq`` columns; this makes the merge
    independent of how readings are split into batches.

    ``batch_rows`` bounds the pivoted batch that may be broadcast; the count
    that checks it reads only the batch. A caller that already knows an upper
    bound of the batch's rows passes it as ``batch_size_hint`` instead.

    With ``with_change`` a column ``change`` tells ``added`` rows and rows that
    were ``updated`` with any measure from the others (NULL).
    """
    wide = widen_observations(staged, with_seq=True)
    b = _prefixed(wide, "b_")
    if batch_size_hint is not None:
        small = batch_size_hint <= batch_rows
    else:
        small = b.count() <= batch_rows
    d = daily.withColumn("_in_daily", F.lit(True))
    bb = b
    batch_keys = b.select(*[f"b_{k}" for k in DAILY_KEY])
    if small:
        bb, batch_keys = F.broadcast(bb), F.broadcast(batch_keys)
    # Every daily row with its batch values, if any (a left join: with a small
    # batch a broadcast, so daily rows are never shuffled; otherwise a shuffled
    # join whose skewed daily keys adaptive execution can split).
    updated = d.join(bb, _key_match(d, bb), "left")
    # Batch keys the daily side lacks: daily keys that occur in the batch
    # (deduplicated, at most the batch size), then an anti join.
    seen = d.select(*DAILY_KEY).join(batch_keys, _key_match(d, batch_keys), "left_semi").distinct()
    fresh = bb.join(F.broadcast(seen) if small else seen, _key_match(seen, bb), "left_anti")
    joined = updated.unionByName(fresh, allowMissingColumns=True)
    merged = _merged_columns(joined, clock, versioned, with_change)
    # After shuffled joins every task holds rows of every year and would write a file into each.
    return merged if small else merged.hint("rebalance", F.col("year"))


def split_by_batch(daily: DataFrame, staged: DataFrame, readings: int) -> tuple[DataFrame, DataFrame]:
    """The daily rows that may have a key of the batch, and those that have none.

    A merge must join only the first ones, which are often few; the others need no shuffle.
    Every key of the batch, which has about ``readings`` rows, sets the bit of its hash, and
    the words that hold the bits (some eight a reading) are broadcast. A row whose bit another
    key has set counts among the first ones, so words that are nearly full cost time only.
    """
    bits = min(max(8 * readings, 64), _MOST_BITS)
    place = F.pmod(F.xxhash64("station_id", "obs_date", F.col("obs_minute").cast("bigint")), F.lit(bits))
    word, bit = F.shiftright(place, 6).alias("_word"), place.bitwiseAND(F.lit(63)).cast("int")
    words = staged.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    is_set = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    looked_up = daily.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return looked_up.where(is_set).select(*daily.columns), looked_up.where(~is_set).select(*daily.columns)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe match of a daily-side key (plain names) with a batch-side key (``b_`` names)."""
    cond = None
    for k in DAILY_KEY:
        c = left[k].eqNullSafe(right[f"b_{k}"])
        cond = c if cond is None else (cond & c)
    return cond


def _merged_columns(joined: DataFrame, clock: dt.datetime | Column, versioned: bool, with_change: bool) -> DataFrame:
    now = _clock(clock)
    in_daily = F.coalesce(F.col("_in_daily"), F.lit(False))
    cols: list[Column] = [F.when(in_daily, F.col(k)).otherwise(F.col(f"b_{k}")).alias(k) for k in DAILY_KEY]
    applies: list[Column] = []
    seq_cols: list[Column] = []
    for m in MEASURES.values():
        apply = F.coalesce(F.col(f"b_has_{m}"), F.lit(False))
        if versioned:
            old_seq = F.when(in_daily, F.col(f"{m}_seq"))
            apply = apply & (old_seq.isNull() | (F.col(f"b_{m}_seq") > old_seq))
            seq_cols.append(F.when(apply, F.col(f"b_{m}_seq")).otherwise(old_seq).alias(f"{m}_seq"))
        applies.append(apply)
        cols.append(F.when(apply, F.col(f"b_{m}")).otherwise(F.when(in_daily, F.col(m))).cast("int").alias(m))
    any_apply = applies[0] | applies[1] | applies[2] | applies[3]
    cols.append(F.when(in_daily, F.col("created_at")).otherwise(now).alias("created_at"))
    modified = F.when(~in_daily | any_apply, now).otherwise(F.col("modified_at"))
    cols.append(modified.cast("timestamp_ntz").alias("modified_at"))
    change = [F.when(~in_daily, "added").when(any_apply, "updated").alias("change")] if with_change else []
    out = joined.select(*cols, *seq_cols, *change).withColumn("year", F.year("obs_date"))
    ordered = DAILY_COLUMNS[:-1] + ([f"{m}_seq" for m in MEASURES.values()] if versioned else []) + ["change"] * with_change + ["year"]
    return out.select(*ordered)


def merge_change_log(daily: DataFrame, staged: DataFrame, batch_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each daily measure a batch would change: old and new value and the winning reading.

    NULL differs from any number and equals NULL. Repeated daily rows give a
    row each; keys absent from the daily table are not listed.
    """
    wide = widen_observations(staged, with_seq=True).filter(_any_measure())
    b = _prefixed(wide, "b_")
    joined = daily.join(broadcast_if_small(b, batch_rows), _key_match(daily, b), "inner")
    per_element = [
        F.struct(
            F.lit(element).alias("element"),
            F.col(f"b_has_{m}").alias("has"),
            F.col(m).alias("old_value"),
            F.col(f"b_{m}").alias("new_value"),
            F.col(f"b_{m}_seq").alias("ingest_seq"),
        )
        for element, m in MEASURES.items()
    ]
    exploded = joined.select("station_id", "obs_date", "obs_minute", F.explode(F.array(*per_element)).alias("c"))
    changed = exploded.filter(F.col("c.has") & ~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
    return changed.select(
        "station_id", "obs_date", "obs_minute", "c.element", "c.old_value", "c.new_value", "c.ingest_seq"
    )


def null_overwrite_readings(daily: DataFrame, staged: DataFrame, batch_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Winning readings with a NULL value that would blank a stored measure.

    One row per such winner and daily row with the same key whose measure is
    not NULL: the key, element, the winner's ``ingest_seq`` and the old value.
    """
    winners = latest_observations(staged.filter(F.col("element").isin(list(MEASURES))))
    blanks = winners.filter(F.col("value").isNull()).select(
        *[F.col(k).alias(f"b_{k}") for k in DAILY_KEY], F.col("element").alias("b_element"), F.col("ingest_seq")
    )
    joined = daily.join(broadcast_if_small(blanks, batch_rows), _key_match(daily, blanks), "inner")
    element = F.col("b_element")
    old = F.when(element == "TMAX", F.col("tmax")).when(element == "TMIN", F.col("tmin"))
    old = old.when(element == "PRCP", F.col("prcp")).when(element == "SNOW", F.col("snow"))
    out = joined.select(
        "station_id", "obs_date", "obs_minute", F.col("b_element").alias("element"), "ingest_seq", old.alias("old_value")
    )
    return out.filter(F.col("old_value").isNotNull())


def conflicting_staged_readings(staged: DataFrame) -> DataFrame:
    """Readings sent more than once with different values for the same key and element.

    NULL counts as one value. ``winning_value`` is the value of the newest reading.
    """
    g = staged.groupBy(*DAILY_KEY, "element").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_distinct("value") + F.max(F.when(F.col("value").isNull(), 1).otherwise(0))).alias("distinct_values"),
        F.max_by("value", "ingest_seq").alias("winning_value"),
    )
    return g.filter(F.col("distinct_values") > 1).select(
        *DAILY_KEY, "element", "readings", F.col("distinct_values").cast("bigint"), "winning_value"
    )


def merge_preview_summary(daily: DataFrame, staged: DataFrame, batch_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """What a merge of ``staged`` would do, as counts, before anything is written.

    One row per check: ``staged_readings`` (rows in the batch), ``new_keys``
    (keys the merge would add), ``updated_rows`` (existing rows that would
    receive a measure), ``changed_measures`` (measures whose value would
    change) and ``blanked_measures`` (stored measures a NULL reading would blank).
    """
    wide = widen_observations(staged)
    b = _prefixed(wide, "b_")
    joined = daily.join(broadcast_if_small(b, batch_rows), _key_match(daily, b), "inner")
    changed, blanked = F.lit(0), F.lit(0)
    for m in MEASURES.values():
        has, old, new = F.col(f"b_has_{m}"), F.col(m), F.col(f"b_{m}")
        changed += (has & ~old.eqNullSafe(new)).cast("int")
        blanked += (has & old.isNotNull() & new.isNull()).cast("int")
    stored = joined.groupBy(*[f"b_{k}" for k in DAILY_KEY]).agg(
        F.sum(_any_measure("b_has_").cast("int")).alias("updated"), F.sum(changed).alias("changed"), F.sum(blanked).alias("blanked")
    )
    rows = F.count(F.lit(1))
    counts = _named_counts(staged, staged_readings=rows).unionByName(_named_counts(wide, new_keys=rows)).unionByName(
        _named_counts(
            stored, new_keys=-rows, updated_rows=F.sum("updated"), changed_measures=F.sum("changed"), blanked_measures=F.sum("blanked")
        )
    )
    return counts.groupBy("check_name").agg(F.sum("n").alias("n"))


def _named_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """One row ``(check_name, n)`` per aggregate of ``df``."""
    named = [F.struct(F.lit(name).alias("check_name"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n")) for name, n in counts.items()]
    return df.agg(F.array(*named).alias("counts")).select(F.inline("counts"))
