"""Benchmark decontamination: find the passages that documents share with
benchmark items and cut them out.

Every task indexes its documents a shard at a time (``PhraseIndex``), looks up
all benchmark phrases at once by backward search, locates their occurrences and
merges them into spans. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tickframe.llm.phrase_index import PhraseIndex
from tickframe.llm.tables import free_name, written
from tickframe.llm.words import ALPHANUMERIC, mix, odd_constants, scan_words, text_slices

LEAKS_TYPE = (
    StructType()
    .add("n_words", "long")
    .add("spans", ArrayType(StructType().add("first", "integer").add("last", "integer")))
    .add("item_ids", ArrayType(StringType()))
    .add("cleaned", "string")
)


#: Phrases that are looked up at once.
TOGETHER = 1 << 18


@dataclass
class Phrases:
    """Distinct benchmark phrases as places in the benchmark's own ``symbols``;
    symbol ``s`` is word ``vocabulary[s - 1]``. Phrase ``p`` belongs to items
    ``items[owners[p]:owners[p + 1]]``."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: np.ndarray
    item_ids: list[str]

    def rows(self, first: int, last: int) -> np.ndarray:
        """The symbols of phrases ``first`` up to ``last``, aligned to the right."""
        starts, lengths = self.starts[first:last], self.lengths[first:last]
        back = np.arange(int(lengths.max(initial=1)), 0, -1)
        at = (starts + lengths)[:, None] - back
        return np.where(back <= lengths[:, None], self.symbols[np.maximum(at, 0)], 0)


def benchmark_phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    """All ``window``-word phrases of (id, text) items; a shorter item is one
    phrase as a whole. Takes about 120 bytes a word while it runs."""
    column = pa.array([text for _, text in items], pa.large_string())
    found = [scan_words(data, bounds, ALPHANUMERIC) for _, _, data, bounds in text_slices(column, size=1 << 40)]
    hashes, offsets = (found[0].hashes, found[0].offsets) if found else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
    counts = np.diff(offsets)
    windows = np.where(counts > 0, np.maximum(1, counts - window + 1), 0)
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), windows)
    starts = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows)
    lengths = np.minimum(counts, window)[owner]
    factors, keys = odd_constants(window + 1, 5), lengths.astype(np.uint64)
    for j in range(window):
        live = lengths > j
        keys[live] += mix(hashes[starts[live] + j]) * factors[j]
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    # An item that repeats a phrase counts once.
    kept = first.copy()
    kept[1:] |= owner[order[1:]] != owner[order[:-1]]
    order, first = order[kept], first[kept]
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    owners = np.append(np.flatnonzero(first), len(order))
    return Phrases(vocabulary, (symbols + 1).astype(np.int32), starts[order[first]], lengths[order[first]], owners, owner[order], [item_id for item_id, _ in items])


def occurrences(words, phrases: Phrases, shard_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, phrase) of every occurrence of every phrase, shard by shard.

    Words outside the benchmark's vocabulary end a piece, and pieces shorter
    than the shortest phrase stay out of the index: neither can hold a phrase.
    A shard ends between pieces, so no occurrence is split."""
    if not len(phrases.lengths) or not len(words.hashes):
        return
    place = np.searchsorted(phrases.vocabulary, words.hashes)
    place[place == len(phrases.vocabulary)] = 0
    symbols = np.where(phrases.vocabulary[place] == words.hashes, place + 1, 0)
    edge = np.ones(len(symbols) + 1, bool)
    edge[1:-1] = (symbols[1:] == 0) | (symbols[:-1] == 0)
    edge[words.offsets] = True
    starts = np.flatnonzero(edge)
    lengths = np.diff(starts)
    useful = (symbols[starts[:-1]] > 0) & (lengths >= phrases.lengths.min())
    starts, lengths = starts[:-1][useful], lengths[useful]
    ends = np.cumsum(lengths + 1)
    first = 0
    while first < len(starts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + shard_words, "right")))
        own = lengths[first:last] + 1
        # Each piece takes the word after it along as its separator.
        source = np.arange(own.sum()) + np.repeat(starts[first:last] - (np.cumsum(own) - own), own)
        text = symbols[np.minimum(source, len(symbols) - 1)]
        text[np.cumsum(own) - 1] = 0
        yield from _search_shard(text, source, phrases)
        first = last


def _search_shard(text, source, phrases):
    index = PhraseIndex(text, len(phrases.vocabulary))
    for first in range(0, len(phrases.lengths), TOGETHER):
        low, high = index.search(phrases.rows(first, first + TOGETHER), phrases.lengths[first : first + TOGETHER])
        found = np.flatnonzero(high > low)
        for chunk in np.array_split(found, max(1, int((high - low).sum()) >> 20)):
            counts = (high - low)[chunk]
            rows = np.arange(counts.sum()) + np.repeat(low[chunk] - (np.cumsum(counts) - counts), counts)
            yield source[index.locate(rows)], np.repeat(first + chunk, counts)


def _search_texts(column: pa.Array, earlier: pa.Array | None, phrases: Phrases, shard_words: int) -> pa.Array:
    """The ``LEAKS_TYPE`` value of every text, joined with what an earlier
    search of the same texts found."""
    out = []
    known = earlier.to_pylist() if earlier is not None else None
    for first, last, data, bounds in text_slices(column):
        words = scan_words(data, bounds, ALPHANUMERIC)
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for at, phrase in occurrences(words, phrases, shard_words):
            np.add.at(cover, at, 1)
            np.add.at(cover, at + phrases.lengths[phrase], -1)
            owners = phrases.owners[phrase + 1] - phrases.owners[phrase]
            item = phrases.items[np.arange(owners.sum()) + np.repeat(phrases.owners[phrase] - (np.cumsum(owners) - owners), owners)]
            text = np.searchsorted(words.offsets, np.repeat(at, owners), "right") - 1
            pairs.append(np.unique(np.stack([text, item], 1), axis=0))
        hit = np.cumsum(cover[:-1]) > 0
        items: dict[int, set[str]] = {}
        for text, item in np.unique(np.concatenate(pairs), axis=0).tolist():
            items.setdefault(text, set()).add(phrases.item_ids[item])
        for i in range(last - first):
            a, b = int(words.offsets[i]), int(words.offsets[i + 1])
            before = known[first + i] if known else None
            found = {"n_words": b - a, "spans": [], "item_ids": [], "cleaned": None}
            if i in items or before and before["spans"]:
                own = hit[a:b].copy()
                for span in before["spans"] if before else ():
                    own[span["first"] : span["last"] + 1] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
                found["spans"] = [{"first": int(x), "last": int(y) - 1} for x, y in zip(edges[::2], edges[1::2])]
                found["item_ids"] = sorted(items.get(i, set()) | set(before["item_ids"] if before else ()))
                raw, kept = data[bounds[i] : bounds[i + 1]].tobytes(), int(bounds[i])
                parts = []
                for x, y in zip(edges[::2], edges[1::2]):
                    parts.append(raw[kept - bounds[i] : words.starts[a + x] - bounds[i]])
                    kept = int(words.ends[a + y - 1])
                parts.append(raw[kept - bounds[i] :])
                found["cleaned"] = b"".join(parts).decode()
            out.append(found)
    return pa.array(out, to_arrow_type(LEAKS_TYPE))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", *, item_id: str = "item_id", item_text: str = "text", window: int = 10, shard_words: int = 1 << 20, slice_bytes: int = 16 << 20) -> tuple[DataFrame, str]:
    """Search every document for every ``window``-word phrase of ``benchmark``.

    Returns ``docs`` with one more column, and that column's name: a struct of
    the number of words, the merged word spans that occur in the benchmark, the
    sorted ids of the items they come from, and the text without those spans
    (NULL if there are none). A NULL or empty text has no words; NULL or empty
    items match nothing; an item with a NULL id counts under the id "".

    Tasks hold one slice of the benchmark of at most about ``slice_bytes``; a
    larger benchmark is searched for slice by slice.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(total // slice_bytes) + 1
    name = free_name(docs, "leaks")
    for part in range(slices):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == part) if slices > 1 else items
        phrases = benchmark_phrases([tuple(r) for r in own.collect()], window)
        if part:
            docs = written(docs, "leaks")
        docs = _add_leaks(docs, text, name, phrases, shard_words)
    return docs, name


def _add_leaks(docs, text, name, phrases, shard_words):
    columns = [c for c in docs.columns if c != name]
    schema = StructType([*(docs.schema[c] for c in columns), StructField(name, LEAKS_TYPE)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = batch.column(name) if name in batch.schema.names else None
            leaks = _search_texts(batch.column(text), earlier, phrases, shard_words)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), leaks], [*columns, name])

    return docs.mapInArrow(search, schema)


def leak_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, how many of them lie in benchmark
    phrases, and a digest of the items those come from."""
    found, leaks = find_leaks(docs.select("doc_id", "text"), benchmark, window=window)
    hit = F.aggregate(f"{leaks}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    ids = F.col(f"{leaks}.item_ids")
    return found.select(
        "doc_id",
        F.col(f"{leaks}.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def cut_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text`` and ``n_chars``
    brought in line; a document that held nothing else goes."""
    found, leaks = find_leaks(docs, benchmark, window=window)
    cleaned = F.col(f"{leaks}.cleaned")
    found = found.where(cleaned.isNull() | F.regexp_like(cleaned, F.lit(r"\S")))
    changed = {"text": F.coalesce(cleaned, "text"), "n_chars": F.when(cleaned.isNull(), F.col("n_chars")).otherwise(F.length(cleaned))}
    return found.select([changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])
