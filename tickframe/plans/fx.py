"""FX price adjustment and the reports built on it.

``adjust_prices`` is the conversion job: each price meets the latest spot of
its currency pair less than ``tolerance`` old (a spot at the price's own
instant counts, one exactly ``tolerance`` old does not), then its pair's
rule, and is converted by the decision table in
:mod:`tickframe.functions.pricing`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.pricing import NO_FACTOR, NO_SPOT, decision_columns
from tickframe.functions.timecols import bucket_of, floor_div, micros, micros_between, shift, to_micros
from tickframe.operators.asof import BUCKET, asof_join, latest_right_instants, match_instants
from tickframe.operators.interval import interval_join
from tickframe.operators.lookup import lookup_join

HOUR = dt.timedelta(hours=1)
KEY, TIME = "ccy_pair", "timestamp"
RULE_COLUMNS = ("ccy_pair", "convert_price", "conversion_factor")
OUTPUT = ["ccy_pair", "timestamp", "price", "new_price", "conversion_applied", "insufficient_data", "error_message"]


def collapse_prices(prices: DataFrame) -> DataFrame:
    """One row per (ccy_pair, timestamp), NULL a group value of its own:
    the lowest non-NULL price and the group's row count ``n_rows``."""
    return prices.groupBy(KEY, TIME).agg(F.min("price").alias("price"), F.count(F.lit(1)).alias("n_rows"))


def has_pair_and_time() -> F.Column:
    """Rows that can take part in matching: pair and time both set."""
    return F.col(KEY).isNotNull() & F.col(TIME).isNotNull()


def spot_instants(spots: DataFrame) -> DataFrame:
    """Spots reduced to one row per pair and instant with the highest
    non-NULL rate (NULL when all are NULL)."""
    return latest_right_instants(spots, KEY, TIME, ["spot_mid_rate"])


def match_spots(
    instants: DataFrame, spots: DataFrame, tolerance: dt.timedelta = HOUR, bucket: dt.timedelta = BUCKET
) -> DataFrame:
    """Distinct (pair, time) ``instants`` (other columns ride along; NULL
    pairs or times get no match) with ``spot_timestamp`` and ``spot_mid_rate`` of their match."""
    matched = match_instants(instants, spot_instants(spots), KEY, TIME, tolerance, bucket)
    extra = [c for c in instants.columns if c not in (KEY, TIME)]
    return matched.select(
        KEY, TIME, *extra, F.col("_m._rt").alias("spot_timestamp"), F.col("_m._rv.spot_mid_rate").alias("spot_mid_rate")
    )


def convert(rows: DataFrame, rules: DataFrame, keep: list[str], decimals: int = 2) -> DataFrame:
    """Look up each row's rule (repeated rules multiply rows, unknown pairs
    pass through) and apply the decision table."""
    ruled = lookup_join(rows, rules.select(*RULE_COLUMNS), KEY, "left")
    return ruled.select(*keep, *decision_columns(decimals=decimals))


def adjust_prices(
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    tolerance: dt.timedelta = HOUR,
    decimals: int = 2,
    bucket: dt.timedelta = BUCKET,
) -> DataFrame:
    """Conversion with prices collapsed per pair and instant (lowest
    non-NULL price kept, NULLs grouped together)."""
    # Collapsed instants with a NULL pair or time are few (one per pair, or
    # per instant) and simply find no spot, so they share the one pass.
    collapsed = collapse_prices(prices).drop("n_rows")
    matched = match_spots(collapsed, spots, tolerance, bucket)
    return convert(matched, rules, [KEY, TIME, "price"], decimals)


def match_spots_per_row(
    prices: DataFrame, spots: DataFrame, tolerance: dt.timedelta = HOUR, bucket: dt.timedelta = BUCKET
) -> DataFrame:
    """Every price row (none dropped or repeated) with ``spot_timestamp``
    and ``spot_mid_rate`` of its as-of match."""
    return asof_join(
        prices, spots, KEY, TIME, ["spot_mid_rate"], tolerance=tolerance, bucket=bucket, match_time="spot_timestamp"
    )


def adjust_prices_per_row(
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    tolerance: dt.timedelta = HOUR,
    decimals: int = 2,
    bucket: dt.timedelta = BUCKET,
    keep: list[str] | None = None,
) -> DataFrame:
    """Conversion of every price row, keeping its security."""
    keep = keep or [KEY, TIME, "security_id", "price"]
    matched = match_spots_per_row(prices, spots, tolerance, bucket)
    return convert(matched, rules, keep, decimals)


def interval_candidates(prices: DataFrame, spots: DataFrame, width: dt.timedelta = HOUR) -> DataFrame:
    """Each price with every spot of its pair in ``(t - width, t]``."""
    right = spots.select(KEY, F.col(TIME).alias("spot_timestamp"), "spot_mid_rate")
    return interval_join(prices, right, KEY, TIME, "spot_timestamp", width, ["spot_timestamp", "spot_mid_rate"])


def latest_arrived(
    instants: DataFrame, spots: DataFrame, tolerance: dt.timedelta, bucket: dt.timedelta, arrival: str
) -> DataFrame:
    """For each distinct (pair, time, arrival) of ``instants``, the latest
    spot within ``tolerance`` that had arrived by then, as ``_seen`` (NULL rates
    lose ties); instants without one are left out.

    The spots of a pair and time bucket are ranked by arrival, so those that had
    arrived by some moment are the first ``k``. Such a prefix is the union of one
    block of 2^j ranks per set bit j of ``k``. Every spot joins its block
    at each level and every instant asks its few blocks, where arrival no longer
    matters and a running maximum over time gives the latest spot.
    """
    reach = F.sequence(bucket_of(shift(F.col(TIME), -tolerance), bucket), bucket_of(TIME, bucket))
    asked = instants.select(KEY, F.col(TIME).alias("_t"), F.col(arrival).alias("_a"), F.explode(reach).alias("_b"))
    offered = spots.select(KEY, F.col(TIME).alias("_t"), F.col(arrival).alias("_a"), bucket_of(TIME, bucket).alias("_b"), "spot_mid_rate").distinct()
    offered = offered.join(asked.select(KEY, "_b").distinct(), [KEY, "_b"], "left_semi")
    spot = F.struct(F.col("_t").alias("t"), F.col("spot_mid_rate").alias("rate"))
    both = offered.select(KEY, "_b", "_t", "_a", spot.alias("_spot")).unionByName(asked, allowMissingColumns=True)

    is_spot = F.col("_spot").isNotNull()
    whole = Window.partitionBy(KEY, "_b")
    arrived = whole.orderBy("_a", F.col("_spot").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = both.withColumn("_k", F.count("_spot").over(arrived)).withColumn("_n", F.count("_spot").over(whole))
    levels = F.sequence(F.lit(0), F.length(F.bin("_n")) - 1)
    # A spot's rank counts from 0, an instant's k is the number of ranks before it.
    place = F.when(is_spot, F.col("_k") - 1).otherwise(F.col("_k"))
    placed = ranked.where("_n > 0").select(KEY, "_b", "_t", "_a", "_spot", place.alias("_k"), F.explode(levels).alias("_level"))
    block = F.call_function("shiftright", F.col("_k"), F.col("_level"))
    # Only blocks of even number are ever asked for.
    placed = placed.withColumn("_block", block).where((F.col("_block") % 2 == 0) == is_spot)
    placed = placed.withColumn("_block", F.when(is_spot, F.col("_block")).otherwise(F.col("_block") - 1))
    earlier = (
        Window.partitionBy(KEY, "_b", "_level", "_block")
        .orderBy("_t", F.col("_spot").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = placed.withColumn("_seen", F.max("_spot").over(earlier)).where(~is_spot)
    return (
        found.where(F.col("_seen.t") > shift(F.col("_t"), -tolerance))
        .groupBy(KEY, F.col("_t").alias(TIME), F.col("_a").alias(arrival))
        .agg(F.max("_seen").alias("_seen"))
    )


def spots_as_received(
    prices: DataFrame,
    spots: DataFrame,
    tolerance: dt.timedelta = HOUR,
    bucket: dt.timedelta = BUCKET,
    arrival: str = "received_at",
) -> DataFrame:
    """Per distinct (pair, time, arrival) of ``prices``: the full as-of
    match (``spot_timestamp``, ``spot_mid_rate``) and the match among spots
    that had arrived by the price's arrival (``seen_spot_timestamp``,
    ``seen_spot_mid_rate``).

    Where every row of the full match had arrived, both are the same, which
    settles most prices in one as-of pass. :func:`latest_arrived` finds
    the spot of the others, however many had not arrived.
    """
    valid_spots = spots.where(has_pair_and_time())
    right = (
        valid_spots.groupBy(F.col(KEY), F.col(TIME).alias("_rt"))
        .agg(F.max("spot_mid_rate").alias("spot_mid_rate"), F.max(arrival).alias("_complete"))
        .select(KEY, "_rt", F.struct("spot_mid_rate").alias("_rv"), "_complete")
    )
    triples = prices.where(has_pair_and_time()).select(KEY, TIME, arrival).distinct()
    full = match_instants(triples, right, KEY, TIME, tolerance, bucket)
    late = F.coalesce(F.col("_m._complete") > F.col(arrival), F.lit(False))
    seen = latest_arrived(full.where(late), valid_spots, tolerance, max(bucket, tolerance), arrival)
    return full.join(seen, [KEY, TIME, arrival], "left").select(
        KEY,
        TIME,
        arrival,
        F.col("_m._rt").alias("spot_timestamp"),
        F.col("_m._rv.spot_mid_rate").alias("spot_mid_rate"),
        F.when(late, F.col("_seen.t")).otherwise(F.col("_m._rt")).alias("seen_spot_timestamp"),
        F.when(late, F.col("_seen.rate")).otherwise(F.col("_m._rv.spot_mid_rate")).alias("seen_spot_mid_rate"),
    )


def adjust_prices_as_received(
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    tolerance: dt.timedelta = HOUR,
    decimals: int = 2,
    bucket: dt.timedelta = BUCKET,
    arrival: str = "received_at",
) -> DataFrame:
    """Per price row: conversion using only spots whose arrival is at or
    before the price's arrival, as a live feed would have done it."""
    both = spots_as_received(prices, spots, tolerance, bucket, arrival)
    rows = prices.join(both.select(KEY, TIME, arrival, F.col("seen_spot_mid_rate").alias("spot_mid_rate")), [KEY, TIME, arrival], "left")
    return convert(rows, rules, [KEY, TIME, "security_id", "price", arrival], decimals)


def late_spot_restatement(
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    tolerance: dt.timedelta = HOUR,
    decimals: int = 2,
    bucket: dt.timedelta = BUCKET,
    arrival: str = "received_at",
) -> DataFrame:
    """Price rows (per rule row) whose published result, computed from the
    spots seen on arrival, differs from the result with all spots."""
    both = spots_as_received(prices, spots, tolerance, bucket, arrival).where(
        ~F.col("spot_mid_rate").eqNullSafe(F.col("seen_spot_mid_rate"))
        | ~F.col("spot_timestamp").eqNullSafe(F.col("seen_spot_timestamp"))
    )
    rows = prices.join(both, [KEY, TIME, arrival], "inner")
    ruled = lookup_join(rows, rules.select(*RULE_COLUMNS), KEY, "left")
    pub = decision_columns(spot="seen_spot_mid_rate", decimals=decimals)
    res = decision_columns(spot="spot_mid_rate", decimals=decimals)
    out = ruled.select(
        KEY,
        TIME,
        "security_id",
        "price",
        arrival,
        pub[0].alias("published_price"),
        pub[1].alias("_pa"),
        pub[3].alias("published_message"),
        res[0].alias("restated_price"),
        res[1].alias("_ra"),
        res[3].alias("restated_message"),
    )
    differs = (
        ~F.col("published_price").eqNullSafe(F.col("restated_price"))
        | ~F.col("_pa").eqNullSafe(F.col("_ra"))
        | ~F.col("published_message").eqNullSafe(F.col("restated_message"))
    )
    return out.where(differs).drop("_pa", "_ra")


def tolerance_sweep(
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    tolerances_minutes=(5, 15, 60, 240),
    bucket: dt.timedelta = BUCKET,
) -> DataFrame:
    """Per pair and tolerance: output rows, conversions, missing spots and
    missing factors of :func:`adjust_prices`.

    The latest spot at or before a price is the same for every tolerance;
    only the age test differs. So one as-of pass with the widest tolerance
    serves all of them.
    """
    widest = dt.timedelta(minutes=max(tolerances_minutes))
    collapsed = collapse_prices(prices).drop("n_rows")
    matched = match_spots(collapsed, spots, widest, bucket)
    ruled = lookup_join(matched, rules.select(*RULE_COLUMNS), KEY, "left")
    swept = ruled.withColumn("tolerance_minutes", F.explode(F.array(*[F.lit(int(t)) for t in tolerances_minutes])))
    age_ok = micros_between("spot_timestamp", TIME) < F.col("tolerance_minutes").cast("long") * F.lit(60_000_000)
    has_spot = F.coalesce(age_ok & F.col("spot_mid_rate").isNotNull(), F.lit(False))
    flag = F.col("convert_price").eqNullSafe(F.lit(True))
    factor = F.col("conversion_factor")
    applied = flag & factor.isNotNull() & has_spot
    no_factor = flag & factor.isNull()
    no_spot = flag & factor.isNotNull() & ~has_spot
    return swept.groupBy(KEY, "tolerance_minutes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(applied, 1)).alias("n_applied"),
        F.count(F.when(no_spot, 1)).alias("n_no_spot"),
        F.count(F.when(no_factor, 1)).alias("n_no_factor"),
    )


def daily_summary(adjusted: DataFrame) -> DataFrame:
    """Per pair and price date: rows, conversions, pass-throughs and the two
    failure kinds of an :func:`adjust_prices` result."""
    return adjusted.groupBy(KEY, F.to_date(TIME).alias("price_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("conversion_applied"), 1)).alias("n_applied"),
        F.count(F.when(~F.col("conversion_applied") & ~F.col("insufficient_data"), 1)).alias("n_passed"),
        F.count(F.when(F.col("error_message") == NO_FACTOR, 1)).alias("n_no_factor"),
        F.count(F.when(F.col("error_message") == NO_SPOT, 1)).alias("n_no_spot"),
    )


def pairs_most_missing_spots(adjusted: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pairs with most 'No spot rate in window' rows."""
    counts = (
        adjusted.where(F.col(KEY).isNotNull() & (F.col("error_message") == NO_SPOT))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_no_spot"))
    )
    # Per-partition top-k then a merge; the ranking window sees ``top`` rows.
    best = counts.orderBy(F.col("n_no_spot").desc(), F.col(KEY).asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_no_spot").desc(), F.col(KEY).asc())).cast("int")
    return best.select(rank.alias("top_rank"), KEY, "n_no_spot")


def spot_age_minutes(prices: DataFrame, spots: DataFrame, tolerance: dt.timedelta = HOUR, bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Per pair and whole minutes of matched spot age: number of price rows
    (age NULL for rows without a match). Matching runs on distinct
    instants weighted by their row counts, so no per-row join is needed."""
    counted = prices.groupBy(KEY, TIME).agg(F.count(F.lit(1)).alias("_n"))
    matched = match_spots(counted, spots, tolerance, bucket)
    age = floor_div(micros_between("spot_timestamp", TIME), 60_000_000).cast("int")
    return matched.groupBy(KEY, age.alias("age_minute")).agg(F.sum("_n").cast("long").alias("n_prices"))


def spot_age_quantiles(matched_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of matched spot age (seconds) per pair."""
    age = micros_between("spot_timestamp", TIME) / F.lit(1_000_000.0)
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy)
    return (
        matched_rows.where(F.col(KEY).isNotNull() & F.col("spot_timestamp").isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_matched"), q.alias("_q"))
        .select(
            KEY,
            "n_matched",
            F.col("_q")[0].alias("p50_age_seconds"),
            F.col("_q")[1].alias("p90_age_seconds"),
            F.col("_q")[2].alias("p99_age_seconds"),
        )
    )


def spot_window_summary(prices: DataFrame, spots: DataFrame, width: dt.timedelta = HOUR) -> DataFrame:
    """Per price row: count, min, max and mean rate of its pair's spots in
    ``(t - width, t]``.

    No price-spot pairs are formed and no sliding frame is re-aggregated.
    Work is partitioned by (pair, ``width`` bucket); each bucket holds its
    own spots plus copies of the previous bucket's. The window of a price at
    ``t`` is then the prefix of its own bucket up to ``t`` (an ascending
    running frame) plus the suffix of the previous bucket after
    ``t - width`` (a descending running frame); both frames grow from an
    unbounded end, so Spark evaluates them incrementally. Results are
    computed per distinct (pair, instant) and joined back to the rows.
    """
    w = micros(width)
    instants = prices.where(has_pair_and_time()).select(KEY, TIME).distinct()
    p = instants.select(
        KEY, TIME, to_micros(TIME).alias("_us"), F.lit(None).cast("double").alias("_rate"), F.lit(0).cast("long").alias("_n"), F.lit(-1).alias("_part")
    )
    p = p.withColumn("_b", floor_div(F.col("_us"), w))
    # Repeated spot rows collapse map-side into one row with a count.
    s = (
        spots.where(has_pair_and_time())
        .groupBy(KEY, TIME, "spot_mid_rate")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(KEY, F.lit(None).cast("timestamp_ntz").alias(TIME), to_micros(TIME).alias("_us"), F.col("spot_mid_rate").alias("_rate"), "_n")
    )
    # _part 1: a spot in its own bucket; 0: its copy in the next bucket.
    s = s.withColumn("_own", floor_div(F.col("_us"), w)).select(
        KEY, TIME, "_us", "_rate", "_n", F.explode(F.array(F.struct(F.col("_own").alias("b"), F.lit(1).alias("part")), F.struct((F.col("_own") + 1).alias("b"), F.lit(0).alias("part")))).alias("_x")
    ).select(KEY, TIME, "_us", "_rate", "_n", F.col("_x.part").alias("_part"), F.col("_x.b").alias("_b"))
    both = p.unionByName(s)
    upto = Window.partitionBy(KEY, "_b").orderBy(F.col("_us").asc()).rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(KEY, "_b").orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, w - 1)
    own = F.col("_part") == 1
    prev = F.col("_part") == 0
    rate = F.col("_rate")

    n = F.col("_n")

    def split(agg, value, cond_a, frame_a, cond_b, frame_b):
        return agg(F.when(cond_a, value)).over(frame_a), agg(F.when(cond_b, value)).over(frame_b)

    # Counts and sums weigh each collapsed row by its number of copies.
    n_a, n_b = split(F.sum, n, own, upto, prev, after)
    v_a, v_b = split(F.sum, F.when(rate.isNotNull(), n), own, upto, prev, after)
    s_a, s_b = split(F.sum, rate * n, own, upto, prev, after)
    lo_a, lo_b = split(F.min, rate, own, upto, prev, after)
    hi_a, hi_b = split(F.max, rate, own, upto, prev, after)
    stats = both.select(
        KEY,
        TIME,
        "_part",
        (F.coalesce(n_a, F.lit(0)) + F.coalesce(n_b, F.lit(0))).alias("n_spots"),
        F.least(lo_a, lo_b).alias("min_rate"),
        F.greatest(hi_a, hi_b).alias("max_rate"),
        F.when(
            F.coalesce(v_a, F.lit(0)) + F.coalesce(v_b, F.lit(0)) > 0,
            (F.coalesce(s_a, F.lit(0.0)) + F.coalesce(s_b, F.lit(0.0))) / (F.coalesce(v_a, F.lit(0)) + F.coalesce(v_b, F.lit(0))),
        ).alias("mean_rate"),
    ).where(F.col("_part") == -1).drop("_part")
    out = prices.join(stats, [KEY, TIME], "left")
    return out.select(
        *prices.columns,
        F.coalesce("n_spots", F.lit(0)).cast("long").alias("n_spots"),
        "min_rate",
        "max_rate",
        "mean_rate",
    )
