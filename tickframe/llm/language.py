"""Language identification with error-correcting output codes.

Every language has a codeword; one linear n-gram classifier predicts each bit of
it. A text gets the language whose codeword costs least under the weighted loss
of all bits, and is ambiguous if another costs nearly as little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickframe.llm.words import text_slices

FEATURES = 1 << 12
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte features of every text, and each text's first one. All
    but letters reads as a space; features around a space in the middle count
    as number ``FEATURES``, which no classifier uses."""
    count = len(bounds) - 1
    spaced = np.full(len(data) + 2 * count, 32, np.uint32)
    folded = _LETTERS[data]
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        spaced[a + 2 * i + 1 : b + 2 * i + 1] = folded[a:b]
    codes = spaced[:-2] | spaced[1:-1] << 8 | spaced[2:] << 16
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    codes[spaced[1:-1] == 32] = FEATURES
    return codes, bounds[:-1] + 2 * np.arange(count)


@dataclass
class LanguageModel:
    """``codewords`` has a row of -1 and 1 for each language, ``weights`` a
    column for each bit, ``trust`` how well each bit was learned."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language number of every text, and 0 (a tie) to 1 (certain)."""
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, _, data, bounds in text_slices(texts, size=1 << 20):
            codes, first = trigrams(data, bounds)
            if not len(codes):
                codes = np.array([FEATURES], np.uint32)
            sums = np.zeros((len(first), self.weights.shape[1] + 1))
            # A long text goes in blocks, so memory does not grow with it.
            for at in range(0, len(codes), 1 << 20):
                block = self.weights_and_count[codes[at : at + (1 << 20)]]
                own = np.unique(np.clip(first - at, 0, None)[np.searchsorted(first, at, "right") - 1 : np.searchsorted(first, at + len(block))])
                row = np.searchsorted(first, at + own, "right") - 1
                np.add.at(sums, row, np.add.reduceat(block, own))
            margins = sums[:, :-1] / np.maximum(1, sums[:, -1:]) + self.offsets
            losses = np.exp(-margins[:, None, :] * self.codewords[None]) @ self.trust
            order = np.argsort(losses, axis=1, kind="stable")
            best.append(order[:, 0])
            ranked = np.take_along_axis(losses, order, 1)
            score.append(1 - ranked[:, 0] / ranked[:, 1] if ranked.shape[1] > 1 else np.ones(len(ranked)))
        return np.concatenate(best), np.concatenate(score)

    def __post_init__(self):
        used = np.ones((FEATURES + 1, 1), np.float32)
        used[FEATURES] = 0
        self.weights_and_count = np.hstack([np.vstack([self.weights, np.zeros((1, self.weights.shape[1]))]), used]).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row per language: every way to split up to five languages in two,
    and ten times the binary logarithm of random balanced splits for more."""
    if languages <= 5:
        bits = [[1 if not i or s >> i - 1 & 1 else -1 for i in range(languages)] for s in range(2 ** max(0, languages - 1) - 1)]
        return np.array(bits, float).reshape(len(bits), languages).T
    rng = np.random.default_rng(7)
    half = np.where(np.arange(languages) % 2, 1.0, -1.0)
    return np.stack([rng.permutation(half) for _ in range(int(10 * np.log2(languages)))], 1)


def fit(features: np.ndarray, labels: np.ndarray, languages: list[str], ridge: float = 1.0) -> LanguageModel:
    """Fit one ridge classifier per bit; ``features`` has the relative n-gram
    frequencies of each sample, ``labels`` its language number."""
    codes = codewords(len(languages))
    if not codes.shape[1]:
        return LanguageModel(languages, codes, np.zeros((FEATURES, 0)), np.zeros(0), np.zeros(0))
    mean, scale = features.mean(0), 1 / (features.std(0) + 1e-4)
    scaled = features - mean
    scaled *= scale
    targets = codes[labels]
    middle = targets.mean(0)
    gram = (scaled @ scaled.T).astype(np.float64)
    gram[np.diag_indices_from(gram)] += ridge * max(1.0, np.trace(gram) / len(gram))
    # Single precision throughout: mixed operands would be copied as doubles.
    weights = scaled.T @ np.linalg.solve(gram, targets - middle).astype(np.float32) * scale[:, None]
    offsets = middle - mean @ weights
    right = (np.sign(features @ weights + offsets) == targets).mean(0)
    return LanguageModel(languages, codes, weights, offsets, np.maximum(0.01, 2 * right - 1))


def learn_languages(labelled: DataFrame, samples: int = 2000) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang; rows without text or lang
    are left out). About ``samples`` texts, spread evenly over the languages and
    picked by a hash of doc_id, train it: the driver holds that many feature
    vectors, however large the table or its texts are."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return fit(np.zeros((0, FEATURES)), np.zeros(0, np.int64), [])
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, samples / len(languages) / counts[lang])))), F.col("lang"))
    # 53 bits of the hash, all that a double holds: no share is too small for them.
    draw = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), 11) / F.lit(float(1 << 53))
    picked = labelled.where(draw < share)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for _, _, data, bounds in text_slices(batch.column("text")):
                codes, first = trigrams(data, bounds)
                for own in np.split(codes, first[1:]):
                    counts = np.bincount(own, minlength=FEATURES + 1)[:FEATURES]
                    vectors.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(vectors, pa.binary())], ["lang", "vector"])

    found = picked.mapInArrow(frequencies, "lang string, vector binary").toArrow()
    langs, vectors = found.column("lang").to_pylist(), [np.frombuffer(v.as_buffer(), np.float32) for v in found.column("vector")]
    # The same rows give the same model in whatever order they arrive.
    order = sorted(range(len(langs)), key=lambda i: (langs[i], blake2b(vectors[i], digest_size=16).digest()))
    learned = sorted(set(langs))
    features = np.empty((len(order), FEATURES), np.float32)
    for row, i in zip(features, order):
        row[:] = vectors[i]
    labels = np.array([learned.index(langs[i]) for i in order], np.int64)
    del found, vectors
    return fit(features, labels, learned)


def identify(text: Column, model: LanguageModel, ambiguous_below: float = 0.02) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each text,
    judged as a whole. NULL and texts without any letter are ``und`` with score
    0; so is everything if the model has learned no language."""

    @pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts):
        import pandas as pd

        best, score = model.predict(pa.array(texts, pa.large_string()))
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": np.clip(score, 0, 1), "ambiguous": score < ambiguous_below})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), predict(text)).otherwise(unknown)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts in no language: NULL, without a letter, or with
    two languages exactly as likely. A model that has learned no language leaves
    every text with a letter."""
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify(F.col("text"), model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] > 0))
