"""Vector codes against a plain calculation."""

import numpy as np
import pytest

from tickframe.llm.vector_codes import Codebook, codebooks_digest, compress_vectors


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_the_first_nearest_entry(seed):
    rng = np.random.default_rng(seed)
    entries, parts = rng.integers(-3, 4, (16, 3)), rng.integers(-5, 6, (500, 3))
    apart = ((parts[:, None] - entries[None]) ** 2).sum(2)
    best, distance = Codebook(entries).nearest(parts)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors of whole vectors in the order of their ids."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()
    for last in [False] * rounds + [True]:
        apart = ((cut[:, None] - books[None]) ** 2).sum(3)
        codes, errors = apart.argmin(1), apart.min(1).sum(1)
        if last:
            return books.transpose(1, 0, 2), codes, errors
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                own = cut[codes[:, part] == entry, part]
                books[entry, part] = own.sum(0) // len(own)


def test_codes_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(400, 8)).round(2)
    rows = [(i, v.tolist(), None if i % 3 else i % 2, "own") for i, v in enumerate(values)]
    # Repeated vectors, and some that take no part.
    rows += [(400 + i, values[i].tolist(), 1, "own") for i in range(5)]
    odd = [(-1, None, 1, "x"), (-2, [1.0, None] * 4, 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("inf")] * 8, 1, "x")]
    table = spark.createDataFrame([*odd, *rows], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    coded, books = compress_vectors(table, scale=64, parts=4, entries=6, rounds=3)
    found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    whole = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64)
    expected, codes, errors = plain_codes(whole, 4, 6, 3)
    assert (np.stack([b.entries for b in books]) == expected).all()
    assert found == {i: (bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(codes, errors.tolist()))}


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    coded, books = compress_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books == [] and len(codebooks_digest(books)) == 64
    coded, books = compress_vectors(spark.createDataFrame([(1, [0.5] * 3, None), (2, [0.5], None), (3, [], "a")], schema))
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0} and len(books) == 8
