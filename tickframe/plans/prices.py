"""Price-feed analytics: per-pair profiles, arrival delays, sampling, bad
ticks, and reports chained on the per-row conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timecols import hour_start, micros, micros_between, to_micros
from tickframe.operators.series import WEEK, gated_rolling

HOUR = dt.timedelta(hours=1)
KEY, TIME = "ccy_pair", "timestamp"


def securities_per_pair(prices: DataFrame) -> DataFrame:
    """Rows and exact distinct non-NULL securities per pair (NULL a group)."""
    return prices.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("security_id").alias("n_securities"))


def approx_securities_per_pair(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct securities per pair."""
    return prices.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("security_id", rsd).alias("approx_securities")
    )


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile price per pair and date."""
    q = F.percentile_approx("price", [0.5, 0.99], accuracy)
    return (
        prices.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull() & F.col("price").isNotNull())
        .groupBy(KEY, F.to_date(TIME).alias("price_date"))
        .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("_q"))
        .select(KEY, "price_date", "n_prices", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p99_price"))
    )


def top_securities(prices: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most priced securities with their row counts.

    Counts are combined map-side, so the shuffle carries one row per
    security and task; the final pick is a per-partition top-k merged once.
    The counts are exact, which is within any approximation bound.
    """
    counts = prices.where(F.col("security_id").isNotNull()).groupBy("security_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("security_id")).limit(top)


def late_arrivals(prices: DataFrame, late_after: dt.timedelta = HOUR) -> DataFrame:
    """Per pair and date: rows, rows landing more than ``late_after`` after
    their time, and the largest delay in seconds."""
    delay = micros_between(TIME, "received_at")
    return (
        prices.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(KEY, F.to_date(TIME).alias("price_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(delay > F.lit(micros(late_after)), 1)).alias("n_late"),
            (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
    )


def stratified_sample(prices: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the rows of every pair, and at least one row per
    pair (NULL a pair of its own).

    Each row draws a seeded uniform number; rows under ``fraction`` are
    kept, and each pair whose smallest draw is not under it adds that one
    row. The per-pair minimum is a map-side combined aggregate.
    """
    drawn = prices.withColumn("_u", F.rand(seed))
    cols = [c for c in prices.columns]
    lowest = (
        drawn.groupBy(KEY)
        .agg(F.min(F.struct("_u", *[F.col(c).alias(f"_{c}") for c in cols])).alias("_m"), F.count(F.lit(1)).alias("_n"))
    )
    # The chance of each row: drawn under the fraction, or lowest of a pair
    # in which none is.
    weight = (1 / (F.lit(fraction) + F.pow(F.lit(1.0 - fraction), "_n") / F.col("_n"))).alias("sample_weight")
    sizes = lowest.select(F.col(KEY).alias("_pair"), "_n")
    kept = drawn.where(F.col("_u") < fraction).join(sizes, F.col(KEY).eqNullSafe(F.col("_pair"))).select(*cols, weight)
    forced = (
        lowest.where(F.col("_m._u") >= fraction)
        .select(*[F.col(f"_m._{c}").alias(c) for c in cols], weight)
    )
    return kept.unionByName(forced)


def bad_ticks(
    prices: DataFrame, z_limit: float = 8.0, accuracy: int = 10_000, prior: int = 20, min_spread: float = 0.01
) -> DataFrame:
    """Prices that are likely bad ticks, with the reason and the level they
    were judged against.

    Each security's normal level is the approximate median of log10 of its
    positive prices on that day (levels drift), drawn towards the one over its
    whole history as if that held ``prior`` prices more; its spread is the
    approximate median absolute deviation of log10 price around its daily
    level over the whole history. All are map-side combined aggregates
    joined back on the security (and date). A row is flagged as:

    * 'zero price' or 'sign flip' (a non-positive price),
    * 'misplaced decimal' when it sits two or more powers of ten away from
      the level, within a tenth of a power of ten of a whole power,
    * 'outlier' when its robust z-score on log10 price exceeds ``z_limit``;
      the spread is floored at ``min_spread`` (log10), so a security whose
      price barely moves is not flagged for ordinary small moves.
    """
    rows = prices.where(F.col("security_id").isNotNull() & F.col("price").isNotNull()).withColumn(
        "_day", F.to_date(TIME)
    )
    positive = rows.where(F.col("price") > 0).withColumn("_lg", F.log10("price"))
    overall = positive.groupBy("security_id").agg(F.percentile_approx("_lg", 0.5, accuracy).alias("_all"))
    daily = positive.groupBy("security_id", "_day").agg(
        F.percentile_approx("_lg", 0.5, accuracy).alias("_dmed"), F.count(F.lit(1)).alias("_dn")
    )
    levels = daily.join(overall, "security_id").select(
        "security_id", "_day", ((F.col("_dn") * F.col("_dmed") + prior * F.col("_all")) / (F.col("_dn") + prior)).alias("_med")
    )
    spread = (
        positive.join(levels, ["security_id", "_day"])
        .groupBy("security_id")
        .agg(F.percentile_approx(F.abs(F.col("_lg") - F.col("_med")), 0.5, accuracy).alias("_mad"))
    )
    # Rows without a time, and days without a positive price, are judged against
    # the whole history; securities without any still have their zeros flagged.
    scored = rows.join(levels, ["security_id", "_day"], "left").join(overall, "security_id", "left").join(spread, "security_id", "left")
    scored = scored.withColumn("_med", F.coalesce("_med", "_all"))
    dist = F.log10(F.col("price")) - F.col("_med")
    robust_z = F.abs(dist) / F.greatest(F.coalesce(F.col("_mad"), F.lit(0.0)) * F.lit(1.4826), F.lit(min_spread))
    whole = F.abs(dist - F.round(dist)) < F.lit(0.1)
    reason = (
        F.when(F.col("price") == 0, "zero price")
        .when(F.col("price") < 0, "sign flip")
        .when((F.abs(dist) >= 2 - 0.1) & whole, "misplaced decimal")
        .when(robust_z > F.lit(z_limit), "outlier")
    )
    return scored.select(
        KEY,
        TIME,
        "security_id",
        "price",
        F.pow(F.lit(10.0), F.col("_med")).alias("typical_price"),
        F.when(F.col("price") > 0, dist).alias("log10_ratio"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def unmatched_pairs(prices: DataFrame, rules: DataFrame, spots: DataFrame) -> DataFrame:
    """Pairs quoted without a rule and rules for pairs never quoted."""
    quoted = prices.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_prices"))
    ruled = rules.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("in_rules", F.lit(True))
    spotted = spots.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("in_spots", F.lit(True))
    both = quoted.withColumn("in_prices", F.lit(True)).join(ruled, KEY, "full_outer")
    one = both.where(F.col("in_prices").isNull() | F.col("in_rules").isNull())
    return one.join(spotted, KEY, "left").select(
        KEY,
        F.coalesce("in_prices", F.lit(False)).alias("in_prices"),
        F.coalesce("in_rules", F.lit(False)).alias("in_rules"),
        F.coalesce("in_spots", F.lit(False)).alias("in_spots"),
        F.coalesce("n_prices", F.lit(0)).cast("long").alias("n_prices"),
    )


def _converted(rows: DataFrame) -> DataFrame:
    return rows.where(
        F.col("conversion_applied")
        & F.col("new_price").isNotNull()
        & F.col("security_id").isNotNull()
        & F.col(TIME).isNotNull()
    )


def end_of_day_marks(per_row: DataFrame) -> DataFrame:
    """Each security's last converted price of each day (lowest price, then
    lowest pair, when several rows share the last instant)."""
    pick = F.min(F.struct((-to_micros(TIME)).alias("_nt"), F.col("new_price").alias("_p"), F.col(KEY).alias("_k")))
    return (
        _converted(per_row)
        .groupBy("security_id", F.to_date(TIME).alias("price_date"))
        .agg(pick.alias("_m"), F.max(TIME).alias("last_timestamp"), F.count(F.lit(1)).alias("n_converted"))
        .select("security_id", "price_date", "last_timestamp", F.col("_m._k").alias(KEY), F.col("_m._p").alias("new_price"), "n_converted")
    )


def converted_hourly_volatility(
    per_row: DataFrame, window: int = 20, step: dt.timedelta = HOUR, split_every: dt.timedelta = WEEK
) -> DataFrame:
    """Hourly closes of each security's converted price (lowest price at the
    hour's latest instant) and their gated rolling stdev."""
    pick = F.min(F.struct((-to_micros(TIME)).alias("_nt"), F.col("new_price").alias("_p")))
    closes = (
        _converted(per_row)
        .groupBy("security_id", hour_start(TIME).alias("hour_start"))
        .agg(pick.alias("_m"))
        .select("security_id", "hour_start", F.col("_m._p").alias("close"))
    )
    out = gated_rolling(closes, "security_id", "hour_start", ["close"], window, step, split_every=split_every, names={"close": "close_stdev"})
    return out.select("security_id", "hour_start", "close", "is_contiguous", "close_stdev")


def converted_daily_volatility(
    per_row: DataFrame, window: int = 20, split_every: dt.timedelta = dt.timedelta(days=365)
) -> DataFrame:
    """Daily closes of each security's converted price (lowest price at the
    day's latest instant) and the gated rolling stdev of the last ``window``
    closes, given only when they span exactly ``window - 1`` days."""
    from tickframe.functions.timecols import floor_time

    day = dt.timedelta(days=1)
    pick = F.min(F.struct((-to_micros(TIME)).alias("_nt"), F.col("new_price").alias("_p")))
    closes = (
        _converted(per_row)
        .groupBy("security_id", floor_time(TIME, day).alias("day_start"))
        .agg(pick.alias("_m"))
        .select("security_id", "day_start", F.col("_m._p").alias("close"))
    )
    out = gated_rolling(closes, "security_id", "day_start", ["close"], window, day, split_every=split_every, names={"close": "close_stdev"})
    return out.select("security_id", F.to_date("day_start").alias("price_date"), "close", "is_contiguous", "close_stdev")
