"""Compress vectors to short codes by product quantisation with Orchard search.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in a small codebook. The nearest entry is found with a list of neighbours for
every entry, sorted by distance: a search walks along the list of the best entry so
far, jumps to the list of any better one, and stops where neighbours are over twice
as far from that entry as the part is, since none beyond can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.nearest import whole_components
from tickframe.llm.tables import written

BLOCK = 1 << 16


class Codebook:
    """Entries (rows of whole numbers) with their sorted lists of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.between = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.neighbours = np.argsort(self.between, axis=1, kind="stable")

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; of equally
        near ones the first. All parts search side by side."""
        count = len(parts)
        best, place = np.zeros(count, np.int64), np.zeros(count, np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(1)
        visited = np.zeros((count, len(self.entries)), bool)
        visited[:, 0] = True
        active = np.arange(count)
        while len(active):
            own = best[active]
            other = self.neighbours[own, place[active]]
            # Squared distances: twice as far is four times as much.
            near = self.between[own, other] <= 4 * distance[active]
            active, other = active[near], other[near]
            place[active] += 1
            fresh = ~visited[active, other]
            asked, other = active[fresh], other[fresh]
            visited[asked, other] = True
            found = ((parts[asked] - self.entries[other]) ** 2).sum(1)
            better = (found < distance[asked]) | (found == distance[asked]) & (other < best[asked])
            moved = asked[better]
            best[moved], distance[moved], place[moved] = other[better], found[better], 0
            active = active[place[active] < len(self.entries)]
        return best, distance


def _blocks(column: pa.Array, parts: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and (row, part, component) of some vectors at a time."""
    for at in range(0, len(column), BLOCK):
        own = pa.concat_arrays([column.slice(at, BLOCK)])
        rows = np.zeros((len(own), parts * width), np.int64)
        rows[np.arange(parts * width) < np.diff(own.offsets.to_numpy())[:, None]] = own.flatten().to_numpy()
        yield at, rows.reshape(len(own), parts, width)


def _sums(vectors: DataFrame, books: list[Codebook], width: int) -> list[tuple[int, int, int, list[int]]]:
    """(part, entry, count, component sums) of the vectors' parts by nearest
    entry: at most one row for each entry."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _blocks(batch.column("vector"), len(books), width):
                for part, book in enumerate(books):
                    best, _ = book.nearest(rows[:, part])
                    used, place = np.unique(best, return_inverse=True)
                    sums = np.zeros((len(used), width), np.int64)
                    np.add.at(sums, place, rows[:, part])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), part)), pa.array(used), pa.array(np.bincount(place)), pa.array(list(sums), pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

    found = vectors.mapInArrow(assigned, "part long, entry long, count long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i))).alias(f"sum_{i}") for i in range(width)]
    return [(r[0], r[1], r[2], list(r[3:])) for r in found.groupBy("part", "entry").agg(F.sum("count"), *totals).collect()]


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> list[Codebook]:
    """A codebook for each part position of ``vectors`` (vec_id, vector of longs).

    Codebooks start as the parts of the ``entries`` smallest vec_ids (all, if
    there are fewer; of one vec_id the smaller vector first). Each round assigns
    every vector's parts and moves each entry to the floor of their mean; unused
    entries stay. Vectors whose length is no multiple of ``parts``, or shorter than
    others, are filled up with zeros. Without vectors there are no codebooks.
    """
    width = -(-max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return []
    start = np.array([r.vector + [0] * (parts * width - len(r.vector)) for r in first], np.int64).reshape(len(first), parts, width)
    books = [Codebook(start[:, part]) for part in range(parts)]
    for _ in range(rounds):
        moved = [book.entries.copy() for book in books]
        for part, entry, count, sums in _sums(vectors, books, width):
            moved[part][entry] = [total // count for total in sums]
        books = [Codebook(own) for own in moved]
    return books


def encode(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """``vectors`` with ``code`` (binary, a byte for each part) and ``error`` (the
    squared distances of all parts to their entries) in place of ``vector``."""
    columns = [c for c in vectors.columns if c != "vector"]
    schema = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns), "code binary", "error long"])
    if not books:
        return vectors.select(*columns, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")).limit(0)
    width = books[0].entries.shape[1]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _blocks(batch.column("vector"), len(books), width):
                found = [book.nearest(rows[:, part]) for part, book in enumerate(books)]
                codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
                error = np.sum([distance for _, distance in found], 0)
                own = [batch.column(c).slice(at, len(rows)) for c in columns]
                yield pa.RecordBatch.from_arrays([*own, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], [*columns, "code", "error"])

    return vectors.mapInArrow(coded, schema)


def codebooks_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components by part, entry and position, comma-separated."""
    return sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def compress_vectors(table: DataFrame, vector: str = "embedding", scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[Codebook]]:
    """Codes of all vectors of ``table`` (vec_id, ``vector``, label), and the codebooks.

    Components become floor(``scale`` * x). Vectors that are NULL or hold a NULL or
    non-finite component are left out; repeated rows all stay. Up to 256 entries
    fit a code's bytes. Returns vec_id, label, code and error; see ``encode``.
    """
    whole = table.select("vec_id", whole_components(F.col(vector), scale).alias("vector"), "label").where("vector is not null")
    whole = written(whole, "vectors")
    books = learn_codebooks(whole.select("vec_id", "vector"), parts, entries, rounds)
    return encode(whole, books), books
