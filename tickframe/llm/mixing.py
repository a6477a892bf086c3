"""Mixing sources to target weights.

Each source gets a target number of words. Whole epochs of a source come first;
the rest of its target is filled by weighted sampling without replacement: every
document draws an exponential key scaled by its quality, and documents join in the
order of their keys until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import written

BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """The share of letters and white space in a text, at least 0.05."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(0.05), F.try_divide(plain, F.length(text))), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    In the order of their names, NULL last, sources take ``weights`` in turn and
    split ``share`` times all words by weight. None gets over ``most`` times its
    own size; what is left over goes to the others by weight again.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", "turn").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(by_room), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    # Sources in the order in which rising shares meet their limits: the first
    # whose limit lies above its share of what is left ends the capped ones.
    ranked = (
        sizes.withColumn("turn", F.row_number().over(by_name))
        .withColumns({"weight": weight, "limit": limit})
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("level", left / others)
        .withColumn("capped", F.col("room") <= F.col("level"))
    )
    level = F.min(F.when(~F.col("capped"), F.struct("room", "turn", "level"))).over(everything)["level"]
    return ranked.withColumn("target", F.when(F.col("capped"), F.col("limit")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def _joined(left: DataFrame, right: DataFrame, how: str, *also: str) -> DataFrame:
    """Join on the source, NULL included, and further columns."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
    condition = F.col("source").eqNullSafe(F.col("_source"))
    for c in also:
        condition &= F.col(c) == F.col(f"_{c}")
    return left.join(renamed, condition, how).drop(*(f"_{c}" for c in ("source", *also)))


def _measured(docs: DataFrame, seed: int, *also: Column) -> DataFrame:
    """Size and sampling key of each document. One without an id draws by its text."""
    drawn = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    draw = (F.pmod(drawn, F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(draw) / text_quality(F.col("text"))).alias("key"), *also)


def _with_taken(measured: DataFrame, plan: DataFrame) -> DataFrame:
    sampled = F.when(F.col("key") < F.col("last_key"), F.col("size")).when(F.col("key") == F.col("last_key"), F.expr("size * rest div key_size")).otherwise(0)
    return _joined(measured, plan, "inner").withColumn("taken", (F.col("epochs") * F.col("size") + sampled).cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document (doc_id, source, text) the mix takes.

    Returns one row per row of ``docs``: doc_id, size (words; 0 for a NULL text),
    source_size, target (of its source) and taken (words, repeats counted). NULL
    is a source of its own. The document at which a target is reached gives only
    the words still missing; rows that repeat it share them. The same rows and
    ``seed`` give the same mix. Other columns are not read.
    """
    measured, plan = _plan(docs, weights, share, most, seed)
    return _with_taken(measured, plan).select("doc_id", "size", "source_size", "target", "taken")


def _plan(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The measured documents, and for each source its whole epochs and the key
    up to which its documents join once more.

    Keys are first summed in ``BUCKETS`` ranges per source, so that only the range
    in which a target is reached is ever sorted, however large the source is.
    """
    measured = _measured(docs, seed)
    measured = written(measured.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * BUCKETS).cast("int")), "sizes")

    buckets = written(measured.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(targets.withColumn("epochs", epochs.cast("long")).withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "targets")

    def reached(parts: DataFrame, order: str, size: str, budget: str) -> DataFrame:
        """The part of each source in which its running size reaches the budget."""
        running = Window.partitionBy("source").orderBy(order)
        return parts.withColumn("rest", F.col(budget) - F.sum(size).over(running) + F.col(size)).where(f"rest > 0 and rest <= {size}")

    last_bucket = reached(_joined(buckets, plan.select("source", "budget"), "inner"), "bucket", "bucket_size", "budget").select("source", "bucket", F.col("rest").alias("budget"))
    at_key = _joined(measured, last_bucket, "inner", "bucket").groupBy("source", "key").agg(F.sum("size").alias("key_size"), F.first("budget").alias("budget"))
    last_key = reached(at_key, "key", "key_size", "budget").select("source", F.col("key").alias("last_key"), "key_size", "rest")
    return measured, written(_joined(plan, last_key, "left"), "plan")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents of the mix, with ``taken``: how many of a document's words
    a training run should read, repeats counted. Rows need no doc_id."""
    _, plan = _plan(docs, weights, share, most, seed)
    taken = _with_taken(_measured(docs, seed, F.struct("*").alias("row")), plan).where("taken > 0")
    return taken.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "taken"), "taken")
