"""Per-key ordered series: positions, lags, contiguity and rolling statistics.

A series is the rows of one key ordered by time, ties broken by extra
columns (ascending, NULLs first). Work is spread over ``(key, time bucket)``
window partitions rather than one partition per key, so a key holding a large
share of the rows is split over many tasks:

* Time context. A gated statistic over the last ``n`` rows only matters when
  those rows span exactly ``(n - 1) * step``, so a row needs only the rows of
  the ``(n - 1) * step`` before it. Each row is copied into the following
  buckets whose start lies within that span; copies give context and are
  dropped afterwards. The result equals one window over the whole series.
* Row context. Plain positions, lags and ungated frames look back a fixed
  number of rows regardless of time. Global positions come from per-bucket
  counts summed over a small per-(key, bucket) table, and the last ``k`` rows
  before each bucket are copied into it as context.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timecols import bucket_of, floor_div, micros, micros_between, to_micros

HOUR = dt.timedelta(hours=1)
WEEK = dt.timedelta(days=7)


def series_order(time: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(time).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def with_time_context(df: DataFrame, time: str, span: dt.timedelta, split_every: dt.timedelta) -> DataFrame:
    """Add ``_b`` (target bucket) and ``_ctx`` (copy) so that bucket ``b``
    holds its own rows plus every row within ``span`` before its start.
    Buckets are at least as wide as ``span``, so a row is in two at most."""
    w = micros(max(split_every, span))
    us = to_micros(time)
    own = floor_div(us, w)
    last = floor_div(us + F.lit(micros(span)), w)
    return df.withColumn("_own", own).withColumn("_b", F.explode(F.sequence(own, last))).withColumn(
        "_ctx", F.col("_b") != F.col("_own")
    ).drop("_own")


# Surplus copies are generated in chunks of this many rows, spread over
# tasks, so a huge group of identical rows is never written by one task.
COPY_CHUNK = 100_000


def collapse_copies(df: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
    """Split exact repeats: ``(kept, surplus)``.

    ``kept`` holds each distinct row up to ``keep`` times; ``surplus``
    holds the distinct rows with ``_extra``, how many more copies there
    were. Counting is a map-side combined aggregate, so a group of copies
    is reduced before it is shuffled.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    kept = counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.least(F.col("_c"), F.lit(keep)).cast("int"))).alias("_j")).drop("_j")
    surplus = counted.where(F.col("_c") > keep).select(*df.columns, (F.col("_c") - keep).alias("_extra"))
    return kept, surplus


def expand_surplus(surplus: DataFrame, columns: list, chunk: int | None = None) -> DataFrame:
    """``_extra`` copies of each surplus row with ``columns`` selected,
    generated chunk by chunk after a round-robin spread of the chunks."""
    chunk = chunk or COPY_CHUNK
    chunks = surplus.select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("_extra") - 1) / F.lit(chunk)).cast("long"))).alias("_chunk")
    )
    spread = chunks.repartition(max(1, surplus.sparkSession.sparkContext.defaultParallelism))
    rows = spread.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_extra") - F.col("_chunk") * chunk).cast("int"))).alias("_i"),
    )
    return rows.select(*columns)


def gated_rolling(
    df: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    window: int = 20,
    step: dt.timedelta = HOUR,
    tiebreak: Sequence[str] = (),
    split_every: dt.timedelta = WEEK,
    names: dict | None = None,
    flag: str | None = "is_contiguous",
) -> DataFrame:
    """Add ``is_contiguous`` and ``<value>_stdev`` per ``values``.

    A row is contiguous when it has at least ``window - 1`` rows before it
    in its series and the row ``window - 1`` places back lies exactly
    ``(window - 1) * step`` earlier, to the microsecond (only the two ends
    count). Then each statistic is the sample standard deviation of the
    non-NULL values of those ``window`` rows (NULL below two values);
    otherwise NULL. Rows with a NULL time must be removed first; ``df``'s
    columns must all be part of the key, time, values or tie-break, so that
    identical rows are interchangeable.

    Exact repeats beyond ``window - 1`` copies are never contiguous (the row
    ``window - 1`` back is a copy at the same instant) and later rows only
    see the last ``window - 1`` copies, so only that many enter the window;
    the rest are emitted directly as non-contiguous rows.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    names = names or {v: f"{v}_stdev" for v in values}
    out_cols = [c for c in df.columns] + ([flag] if flag else []) + [names[v] for v in values]
    if window == 1:
        # A one-row window spans zero steps: always contiguous, never a value.
        return df.select(
            *df.columns,
            *([F.lit(True).alias(flag)] if flag else []),
            *[F.lit(None).cast("double").alias(names[v]) for v in values],
        )
    span = step * (window - 1)
    kept, surplus = collapse_copies(df, window - 1)
    ctx = with_time_context(kept, time, span, split_every)
    order = Window.partitionBy(key, "_b").orderBy(*series_order(time, tiebreak))
    frame = order.rowsBetween(-(window - 1), 0)
    lag_time = F.lag(time, window - 1).over(order)
    contiguous = F.coalesce(micros_between(lag_time, F.col(time)) == F.lit(micros(span)), F.lit(False))
    stats = [F.when(F.col("_gate"), F.stddev_samp(v).over(frame)).alias(names[v]) for v in values]
    out = ctx.withColumn("_gate", contiguous).select(*df.columns, "_ctx", "_gate", *stats).where(~F.col("_ctx"))
    windowed = out.select(*df.columns, *([F.col("_gate").alias(flag)] if flag else []), *[names[v] for v in values])
    extra = expand_surplus(
        surplus,
        [*df.columns, *([F.lit(False).alias(flag)] if flag else []), *[F.lit(None).cast("double").alias(names[v]) for v in values]],
    )
    return windowed.unionByName(extra).select(*out_cols)


def gated_rolling_by_length(
    df: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    window: str,
    longest: int,
    step: dt.timedelta = HOUR,
    tiebreak: Sequence[str] = (),
    split_every: dt.timedelta = WEEK,
) -> DataFrame:
    """:func:`gated_rolling` in one pass for series whose window lengths differ.

    Column ``window`` has a series' length, from 1 to ``longest``. Spark's frames
    have one size for all rows, so positions are stretched instead: the shorter a
    series' window, the further apart its rows, and one RANGE frame takes in
    exactly the last ``window`` rows of each.
    """
    before = F.col(window).cast("long") - 1
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    # As in gated_rolling, further copies of a row are contiguous for no window.
    keep = F.greatest(before, F.lit(1))
    kept = counted.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("_c"), keep))).alias("_j")).drop("_j")
    surplus = counted.where(F.col("_c") > keep).select(*df.columns, (F.col("_c") - keep).alias("_extra"))
    own, last = (floor_div(at, micros(split_every)) for at in (to_micros(time), to_micros(time) + before * micros(step)))
    context = kept.withColumn("_own", own).withColumn("_b", F.explode(F.sequence(own, last)))

    series = Window.partitionBy(key, "_b")
    reach = 2 * longest * longest
    stretch = F.when(before > 0, F.call_function("div", F.lit(reach), F.greatest(before, F.lit(1)))).otherwise(reach + 1)
    placed = context.withColumn("_at", F.row_number().over(series.orderBy(*series_order(time, tiebreak))) * stretch)
    frame = series.orderBy("_at").rangeBetween(-reach, 0)
    full = F.count(F.lit(1)).over(frame) == before + 1
    spans = micros_between(F.min(time).over(frame), F.col(time)) == before * micros(step)
    stats = [F.when(F.col("is_contiguous"), F.stddev_samp(v).over(frame)).alias(f"{v}_stdev") for v in values]
    found = placed.withColumn("is_contiguous", full & spans).select(*df.columns, "_own", "_b", "is_contiguous", *stats)
    single = before == 0
    extra = expand_surplus(surplus, [*df.columns, single.alias("is_contiguous"), *[F.lit(None).cast("double").alias(f"{v}_stdev") for v in values]])
    return found.where(F.col("_b") == F.col("_own")).drop("_own", "_b").unionByName(extra)


def bucket_offsets(df: DataFrame, key: str, time: str, split_every: dt.timedelta, weight: str | None = None) -> DataFrame:
    """Per (key, bucket): ``_start`` (global 1-based position of its first
    row) and ``_cnt`` (rows, or the sum of ``weight``). Small: one row per
    key and bucket."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(F.col(key), bucket_of(time, split_every).alias("_b")).agg(n.cast("long").alias("_cnt"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0)) + 1)


def _join_offsets(df: DataFrame, offsets: DataFrame, key: str, time: str, split_every: dt.timedelta) -> DataFrame:
    o = offsets.select(F.col(key).alias("_ok"), F.col("_b").alias("_ob"), "_start", "_cnt")
    d = df.withColumn("_b", bucket_of(time, split_every))
    return d.join(o, d[key].eqNullSafe(o["_ok"]) & (d["_b"] == o["_ob"]), "inner").drop("_ok", "_ob")


def positioned_copies(
    df: DataFrame,
    key: str,
    time: str,
    back: int,
    tiebreak: Sequence[str] = (),
    split_every: dt.timedelta = WEEK,
) -> tuple[DataFrame, DataFrame]:
    """Rows with exact global positions, exact repeats collapsed.

    Returns ``(kept, surplus)``. Each distinct row with ``c`` copies keeps
    its first ``back`` and last ``back`` copies in ``kept`` (all of them when
    ``c <= 2 * back``), with ``position``, ``_b``, ``_start``, ``_cnt`` and
    ``_deep`` (true for copies at least ``back`` into their group, whose
    ``back`` rows of history are all copies of themselves). Any row's
    ``back`` predecessors are kept rows. ``surplus`` has one row per distinct
    row with more copies, with ``_f`` (position of its first copy) and
    ``_extra`` (the copies left out, all deep).
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    offsets = bucket_offsets(counted, key, time, split_every, weight="_c")
    located = _join_offsets(counted, offsets, key, time, split_every)
    before = Window.partitionBy(key, "_b").orderBy(*series_order(time, tiebreak)).rowsBetween(Window.unboundedPreceding, -1)
    located = located.withColumn("_f", F.col("_start") + F.coalesce(F.sum("_c").over(before), F.lit(0)))
    c = F.col("_c")
    copies = F.when(c <= 2 * back, F.sequence(F.lit(0), (c - 1).cast("int"))).otherwise(
        F.concat(F.sequence(F.lit(0), F.lit(back - 1)), F.sequence((c - back).cast("int"), (c - 1).cast("int")))
    )
    kept = located.select(*df.columns, "_b", "_start", "_cnt", "_f", F.explode(copies).alias("_j")).select(
        *df.columns,
        "_b",
        "_start",
        "_cnt",
        (F.col("_f") + F.col("_j")).cast("long").alias("position"),
        (F.col("_j") >= back).alias("_deep"),
    )
    surplus = located.where(c > 2 * back).select(*df.columns, "_f", (c - 2 * back).alias("_extra"))
    return kept, surplus


def with_row_context(
    df: DataFrame,
    key: str,
    time: str,
    back: int,
    tiebreak: Sequence[str] = (),
    split_every: dt.timedelta = WEEK,
) -> tuple[DataFrame, DataFrame]:
    """``(rows, surplus)`` from :func:`positioned_copies`, where every bucket
    of ``rows`` also holds copies (``_ctx``) of the ``back`` positions before
    its first row, so a window over ``(key, _b)`` ordered by position sees
    ``back`` positions of history."""
    kept, surplus = positioned_copies(df, key, time, back, tiebreak, split_every)
    own = kept.withColumn("_ctx", F.lit(False))
    offsets = bucket_offsets(df, key, time, split_every)
    # For each bucket, the earlier buckets holding any of the ``back``
    # positions before its first row: at most ``back`` of them, found on the
    # small per-(key, bucket) table.
    previous = Window.partitionBy(key).orderBy("_b").rowsBetween(-back, -1)
    sources = (
        offsets.withColumn("_prev", F.collect_list(F.struct("_b", "_start", "_cnt")).over(previous))
        .select(F.col(key).alias("_ok"), F.col("_b").alias("_tb"), F.col("_start").alias("_tstart"), F.explode("_prev").alias("_src"))
        .where(F.col("_src._start") + F.col("_src._cnt") - 1 >= F.col("_tstart") - back)
        .select("_ok", "_tb", "_tstart", F.col("_src._b").alias("_sb"))
    )
    tail = kept.where(F.col("position") >= F.col("_start") + F.col("_cnt") - back)
    copies = (
        tail.join(sources, tail[key].eqNullSafe(sources["_ok"]) & (tail["_b"] == sources["_sb"]), "inner")
        .where(F.col("position") >= F.col("_tstart") - back)
        .select(*[tail[c] for c in df.columns], "position", "_deep", F.col("_tb").alias("_b"))
        .withColumn("_ctx", F.lit(True))
    )
    rows = own.drop("_start", "_cnt").unionByName(copies)
    return rows, surplus


def expand_positions(surplus: DataFrame, back: int, columns: list, chunk: int | None = None) -> DataFrame:
    """The left-out copies of :func:`positioned_copies` with their
    ``position``, generated in spread chunks, selecting ``columns``."""
    chunk = chunk or COPY_CHUNK
    chunks = surplus.select(
        "*", F.explode(F.sequence(F.lit(0), ((F.col("_extra") - 1) / F.lit(chunk)).cast("long"))).alias("_chunk")
    )
    spread = chunks.repartition(max(1, surplus.sparkSession.sparkContext.defaultParallelism))
    rows = spread.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_extra") - F.col("_chunk") * chunk).cast("int"))).alias("_i"),
    ).withColumn("position", (F.col("_f") + F.lit(back) + F.col("_chunk") * chunk + F.col("_i") - 1).cast("long"))
    return rows.select(*columns)


def carry_last(
    df: DataFrame, key: str, time: str, value: str, out: str, split_every: dt.timedelta = WEEK, strict: bool = False
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row in its
    key's time order (strictly before when ``strict``), reaching across
    time buckets through a small per-(key, bucket) table. ``time`` must be
    unique per key and non-NULL."""
    b = bucket_of(time, split_every)
    d = df.withColumn("_b", b)
    frame_end = -1 if strict else Window.currentRow
    inner = Window.partitionBy(key, "_b").orderBy(time).rowsBetween(Window.unboundedPreceding, frame_end)
    local = d.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(inner))
    last_in_bucket = (
        d.where(F.col(value).isNotNull())
        .groupBy(key, "_b")
        .agg(F.max_by(F.col(value), F.col(time)).alias("_lastv"))
    )
    buckets = d.select(key, "_b").distinct()
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        buckets.join(last_in_bucket, [key, "_b"], "left")
        .withColumn("_carry", F.last("_lastv", ignorenulls=True).over(earlier))
        .select(F.col(key).alias("_ck"), F.col("_b").alias("_cb"), "_carry")
    )
    joined = local.join(carry, local[key].eqNullSafe(carry["_ck"]) & (local["_b"] == carry["_cb"]), "left")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_b", "_local", "_ck", "_cb", "_carry")
