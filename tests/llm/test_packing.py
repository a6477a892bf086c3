"""Token pieces against the tokenizer itself, and packing under every capacity."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.packing import Capacity, best_fit, pack_pieces, token_pieces


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_what_the_tokenizer_gives(spark, tokenizer_file):
    texts = ["It's a Test, isn't it?", None, "", " \t\n", "don\u2019t\u00a0stop\u2003now \x1f e\u0301te\u0301", "a <|endoftext|>b <|startoftext|>", "word " * 50, "x" * 3000, "\u65e5\u672c\u8a9e 123"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = defaultdict(dict)
    for r in token_pieces(docs, tokenizer_file, end_id=1, most=16).collect():
        found[r.doc_id][r.piece] = (r.start, r.length, np.frombuffer(r.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[i] == {k: (16 * k, len(ids[16 * k : 16 * k + 16]), ids[16 * k : 16 * k + 16]) for k in range(-(-len(ids) // 16))}


@pytest.mark.parametrize("capacity", [Capacity(), Capacity(documents=3), Capacity(tokens=1000, documents=50, attention=300_000)])
def test_every_capacity_holds(capacity):
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.geometric(0.01, 5000), 500)
    sequence, offset = best_fit(lengths, capacity)
    used = np.stack([np.bincount(sequence, w) for w in (lengths, np.ones(5000), lengths.astype(float) ** 2)])
    limits = np.array([[capacity.tokens], [capacity.documents], [capacity.attention]])
    assert (used <= limits).all() and (used[0] > 0).all()
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    assert all(offset[order[i]] == (ends[i - 1] if i and sequence[order[i]] == sequence[order[i - 1]] else 0) for i in range(5000))
    # No packing needs fewer sequences than the scarcest capacity alone.
    assert used.shape[1] <= 1.1 * (used.sum(1) / limits[:, 0]).max() + 1


def test_groups_are_packed_apart(spark):
    pieces = spark.range(3000).select("id", (1 + F.col("id") % 700).alias("length"), F.lit("own").alias("group"))
    found = pack_pieces(pieces, Capacity(1000), together=1000).toPandas()
    assert len(found) == 3000 and set(found.group) == {"own"}
    own = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (own["length"].sum() <= 1000).all() and (found.offset == own["length"].cumsum() - found["length"]).all()
    assert own.ngroups <= 1.03 * found["length"].sum() / 1000 + 3
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_a_piece_that_fits_nowhere():
    with pytest.raises(ValueError, match="fits no sequence"):
        best_fit(np.array([30]), Capacity(tokens=100, attention=400))
