"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hashes, A and B, are computed for each document. Every
pair (A[i], B[j]) is the key of one table, so ``m + m`` short hashes serve
``m * m`` tables. Documents that share a key are candidates; their whole shingle
sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.tables import free_name, written
from tickframe.llm.words import SPACED, mix, odd_constants, scan_words, shingle_sets, text_slices

#: Hashes in each collection, and minimums in each hash. Two documents that
#: share 80 % of their shingles miss each other in all tables with a chance of
#: 2 * (1 - 0.8 ** 2) ** 8, about 1 in 1,800; at 90 % it is 1 in 300,000.
COLLECTION = 8
MINIMUMS = 2


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    factors = odd_constants(2 * COLLECTION * MINIMUMS, 3)
    for batch in batches:
        for first, last, data, bounds in text_slices(batch.column("text")):
            values, offsets = shingle_sets(scan_words(data, bounds, SPACED), shingle)
            sizes = np.diff(offsets)
            filled = np.flatnonzero(sizes)
            minimums = np.zeros((last - first, len(factors)), np.uint64)
            for k, factor in enumerate(factors if len(filled) else ()):
                minimums[filled, k] = np.minimum.reduceat((values ^ (factor >> np.uint64(7))) * factor, offsets[filled])
            hashes = mix((minimums.reshape(last - first, -1, MINIMUMS) * odd_constants(MINIMUMS, 4)).sum(2, dtype=np.uint64)).view(np.int64)
            digests = [blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            collections = [pa.FixedSizeListArray.from_arrays(pa.array(half.ravel()), COLLECTION).cast(pa.list_(pa.int64())) for half in (hashes[:, :COLLECTION], hashes[:, COLLECTION:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last], pa.array(sizes), pa.array(digests, pa.binary()), *collections],
                ["doc_id", "n_shingles", "digest", "hashes_a", "hashes_b"],
            )


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole shingle sets are similar enough."""

    def sets(column):
        for _, _, data, bounds in text_slices(column):
            values, offsets = shingle_sets(scan_words(data, bounds, SPACED), shingle)
            for a, b in zip(offsets[:-1], offsets[1:]):
                yield values[a:b]

    for batch in batches:
        keep = []
        for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
            shared = 0
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` whose texts are similar enough."""
    joined = pairs
    for node in ("a", "b"):
        joined = joined.join(texts.select(F.col("doc_id").alias(node), F.col("text").alias(f"text_{node}")).hint("merge"), node)
    return joined.mapInArrow(lambda batches: _similar(batches, shingle, percent), "a long, b long")


def _with_group(df: DataFrame, groups: DataFrame, node: str) -> DataFrame:
    """Add ``group_<node>``: the component of that node, itself if it has no link."""
    own = groups.select(F.col("node").alias(node), F.col("component").alias("_group"))
    return df.join(own.hint("merge"), node, "left").withColumn(f"group_{node}", F.coalesce("_group", node)).drop("_group")


def _shingles(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, as one list per row."""
    for batch in batches:
        for first, last, data, bounds in text_slices(batch.column("text")):
            values, offsets = shingle_sets(scan_words(data, bounds, SPACED), shingle)
            sets = pa.LargeListArray.from_arrays(offsets, values.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[first:last] for c in ("first_id", "n_shingles", "group")), sets], ["first_id", "n_shingles", "group", "shingles"])


def _pairs_across_groups(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All pairs of ``members`` (first_id, n_shingles, group) of different groups
    that may share ``percent`` % of their shingles: an exact prefix filter.

    All sets are put in one order, rare shingles first. Two sets as alike as that
    then share a shingle early in both, with enough after it in each. What only
    one group holds cannot be shared with another and comes before everything
    else, so texts that have much of their own never meet, however many share the
    rest. The larger set of a pair looks for the smaller one by size class.
    """
    sets = members.join(texts.withColumnRenamed("doc_id", "first_id").hint("merge"), "first_id").select("first_id", "n_shingles", "group", "text").mapInArrow(
        lambda batches: _shingles(batches, shingle), "first_id long, n_shingles long, group long, shingles array<long>"
    )
    held = written(sets.select("first_id", "n_shingles", "group", F.explode("shingles").alias("shingle")), "shingles")
    common = held.groupBy("shingle").agg(F.count("group").alias("holders"), F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    # What follows a shingle in this order, itself included, bounds what is shared.
    ordered = held.join(common.select("shingle", "holders").hint("merge"), "shingle").groupBy("first_id", "n_shingles", "group").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("order"))
    early = F.slice("order", F.lit(1), F.greatest(F.lit(0), F.size("order") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1))
    prefixes = ordered.select("first_id", "n_shingles", "group", F.size("order").alias("shared"), F.posexplode(early["shingle"]).alias("place", "shingle"))
    prefixes = written(prefixes.select("first_id", "n_shingles", "group", "shingle", (F.col("shared") - F.col("place")).alias("left")), "prefixes")

    size_class = lambda size: F.floor(F.log(size.cast("double")) * 10)
    reach = F.least(F.col("n_shingles"), F.floor(F.col("left") * (100 + percent) / percent) - F.col("n_shingles"))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    smaller = prefixes.where(F.col("left") * (100 + percent) >= 2 * percent * F.col("n_shingles")).withColumn("class", size_class(F.col("n_shingles")))
    larger = prefixes.where(reach >= least).withColumn("class", F.explode(F.sequence(size_class(least), size_class(reach))))

    def side(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The members, and what is possible for each group of them at best."""
        renamed = rows.select("shingle", "class", *(F.col(c).alias(f"{c}_{name}") for c in ("first_id", "n_shingles", "group", "left")))
        best = renamed.groupBy("shingle", "class", f"group_{name}").agg(F.min(f"n_shingles_{name}").alias(f"n_shingles_{name}"), F.max(f"left_{name}").alias(f"left_{name}"))
        return renamed, best

    (small, small_groups), (large, large_groups) = side(smaller, "x"), side(larger, "y")
    possible = F.least("left_x", "left_y") * (100 + percent) >= percent * (F.col("n_shingles_x") + F.col("n_shingles_y"))
    # Groups meet first, so members of one large group never do.
    met = small_groups.join(large_groups.hint("merge"), ["shingle", "class"]).where((F.col("group_x") != F.col("group_y")) & possible).select("shingle", "class", "group_x", "group_y")
    pairs = met.join(small.hint("merge"), ["shingle", "class", "group_x"]).join(large.hint("merge"), ["shingle", "class", "group_y"]).where(possible)
    return pairs.select(F.least("first_id_x", "first_id_y").alias("a"), F.greatest("first_id_x", "first_id_y").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id`` long, ``text``) whose sets of ``shingle``-word
    sequences share at least ``percent`` % of their union, directly or through
    others.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether the row has that id). A
    document without words has 0 shingles and stands alone; so does one without
    an id, whose component_id is NULL and which is kept. Other columns are not read.

    Equal sets are folded into one representative first, so groups of copies
    cost one row each from there on. In a table's bucket every member is compared
    with its smallest id, and members still apart after that with the largest id
    and with a member picked by hash, a different one in each table. This joins
    most groups at the cost of a few pairs per member. Members of a bucket that
    are still in different groups are then compared wherever their rarest shingles
    leave room for a link, so no link between documents that share a bucket is
    lost, and many unlike documents on one template do not meet in pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = written(
        docs.mapInArrow(lambda batches: _signatures(batches, shingle), "doc_id long, n_shingles long, digest binary, hashes_a array<long>, hashes_b array<long>"),
        "signatures",
    )
    classes = written(
        signatures.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("hashes_a").alias("hashes_a"), F.first("hashes_b").alias("hashes_b")),
        "classes",
    )
    keys = (
        classes.select("first_id", F.posexplode("hashes_a").alias("i", "hash_a"), "hashes_b")
        .select("first_id", "i", "hash_a", F.posexplode("hashes_b").alias("j", "hash_b"))
        .select("first_id", F.xxhash64("i", "hash_a", "j", "hash_b").alias("key"))
    )
    buckets = keys.groupBy("key").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"), F.min_by("first_id", F.xxhash64("first_id", "key")).alias("any"), F.count("key").alias("size"))
    met = written(keys.join(buckets.where("low < high").hint("merge"), "key"), "buckets")
    pairs = written(
        met.select("first_id", F.explode(F.array("low", "high", "any")).alias("other"), "low")
        .where("first_id <> other")
        .groupBy(F.least("first_id", "other").alias("a"), F.greatest("first_id", "other").alias("b"))
        .agg(F.max(F.col("other") == F.col("low")).alias("to_lowest")),
        "pairs",
    )
    # Most texts meet no other: only the rest are moved again to compare them.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(docs.join(paired.hint("merge"), "doc_id", "left_semi"), "texts")
    groups = connected_components(_linked(pairs.where("to_lowest").select("a", "b"), texts, shingle, percent))
    apart = _with_group(_with_group(pairs.where("not to_lowest"), groups, "a"), groups, "b").where("group_a <> group_b")
    found = _linked(apart.select("a", "b"), texts, shingle, percent)
    merged = connected_components(_with_group(_with_group(found, groups, "a"), groups, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    components = _with_group(classes.select("digest", "first_id", "n_shingles"), groups, "first_id").join(merged.hint("merge"), F.col("group_first_id") == merged.node, "left")
    components = written(components.select("digest", "first_id", "n_shingles", F.coalesce("component", "group_first_id").alias("group")), "groups")

    # Three members have all met one another; in larger buckets some have not.
    crowded = met.where("size > 3").select("key", "first_id").join(components.drop("digest").hint("merge"), "first_id")
    mixed = crowded.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    members = written(crowded.join(mixed.select("key").hint("merge"), "key").select("first_id", "n_shingles", "group").distinct(), "members")
    unseen = written(_pairs_across_groups(members, texts, shingle, percent).join(pairs.select("a", "b").hint("merge"), ["a", "b"], "left_anti"), "unseen")
    group = lambda node: components.select(F.col("first_id").alias(node), F.col("group").alias(f"group_{node}")).hint("merge")
    found = _linked(unseen, texts, shingle, percent).join(group("a"), "a").join(group("b"), "b")
    last = connected_components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    labels = components.join(last.hint("merge"), components.group == last.node, "left").select("digest", F.coalesce("component", "group").alias("group_id"))
    return signatures.join(labels.hint("merge"), "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group. Of rows that
    repeat a doc_id and its text one stays, while unlike texts under one doc_id
    all do, as do rows without a doc_id."""
    groups = near_duplicate_groups(docs, shingle, percent)
    kept = groups.where("kept and doc_id is not null").select("doc_id").distinct()
    digest = free_name(docs, "text_digest")
    named = docs.join(kept.hint("merge"), "doc_id", "left_semi").withColumn(digest, F.sha2("text", 256)).dropDuplicates(["doc_id", digest])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
