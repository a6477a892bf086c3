"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and the cost of attention,
which grows with the square of a document's length. Pieces go longest first, each
into the open sequence that fits it best under every capacity.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickframe.llm.tables import free_name

#: Pieces that are packed together: enough to leave few gaps, little enough for a task.
TOGETHER = 1 << 16
KNOWN_WORDS = 1 << 20
#: Bytes of text that are encoded at once.
TEXT_BLOCK = 32 << 20


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most. ``attention`` bounds the sum of squared lengths."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2


class WordEncoder:
    """A tokenizer that remembers up to ``KNOWN_WORDS`` words and their ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.ids, self.starts = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids end to end, and where those of each word start and end."""
        place = pc.index_in(words, self.words)
        new = words.filter(place.is_null())
        ids, starts = encode_words(self.tokenizer, new.to_pylist())
        ids, starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, starts[1:] + len(self.ids)])
        at = place.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(new))
        if len(starts) <= KNOWN_WORDS:
            self.words, self.ids, self.starts = pa.concat_arrays([self.words, new]), ids, starts
        return ids, starts[at], starts[at + 1]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One for all tasks of a worker process."""
    return WordEncoder(path)


def encode_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and their offsets. Words are encoded in
    one run with a special token between them, if the tokenizer has one."""
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special and not (t.lstrip or t.rstrip or t.single_word)]
    if not specials or any(s in " ".join(words) for s in specials):
        found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        offsets = np.cumsum([0, *map(len, found)])
        return np.array([i for ids in found for i in ids], np.uint32), offsets
    between = tokenizer.token_to_id(specials[0])
    parts = [specials[0].join([*words[at : at + 4096], ""]) for at in range(0, len(words), 4096)]
    runs = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
    ids = np.concatenate(runs) if runs else np.zeros(0, np.uint32)
    ends = np.flatnonzero(ids == between)
    return ids[ids != between], np.concatenate([[0], ends - np.arange(len(ends))])


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and their offsets. NULL reads as empty.
    The tokenizer must treat words apart by white space alone, so that each
    distinct word is encoded once."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words = split.flatten().dictionary_encode()
    ids, first, last = encoder.encode(words.dictionary)
    word = words.indices.to_numpy()
    sizes = (last - first)[word]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], sizes)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    return ids[source], ends[bounds]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, most: int = 4096) -> DataFrame:
    """``docs`` (text) as pieces of at most ``most`` tokens: ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length`` and ``ids``
    (little-endian, 32 bits each) in place of ``text``.

    Each document ends with ``end_id``, so an empty or NULL text is one token.
    Only documents longer than ``most`` are cut. The tokenizer splits at white
    space, as those with pre-tokenized words do.
    """
    new = {"piece": "int", "start": "long", "length": "long", "ids": "binary"}
    columns = [c for c in docs.columns if c != "text" and c.lower() not in new]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns), *(f"{c} {kind}" for c, kind in new.items())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            edges = np.flatnonzero(np.diff(sizes // TEXT_BLOCK)) + 1
            for first, last in zip([0, *edges], [*edges, len(batch)]):
                if first < last:
                    yield pieces(batch.slice(first, last - first), encoder)

    def pieces(batch, encoder):
        ids, offsets = encode_texts(batch.column("text"), encoder)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // most)
        row = np.repeat(np.arange(len(batch)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[row] + piece * most
        ends = np.minimum(starts + most, offsets[row + 1])
        own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.append(starts, len(ids)) * 4), pa.py_buffer(ids)]).cast(pa.binary())
        found = [pa.array(piece.astype(np.int32)), pa.array(piece * most), pa.array(ends - starts), own]
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in columns), *found], [*columns, *new])

    return docs.mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. Pieces go longest first into the open
    sequence whose free shares have the smallest weighted product with the piece's
    needs, which is the one left fullest; a new one opens where none has room.

    Sequences that are equally free are interchangeable, so they are kept in
    stacks, one for each kind, and all pieces of a length are placed together.
    Room for more documents or attention than the free tokens could use is not
    told apart.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    changes = np.flatnonzero(np.diff(lengths[order])) + 1
    usable = lambda tokens, documents, attention: (tokens, min(documents, tokens), min(attention, tokens**2))
    stacks: dict[tuple[int, int, int], list[int]] = {}
    opened = 0
    for own in np.split(order, changes) if len(order) else ():
        length = int(lengths[own[0]])
        need = np.array([length, 1, length**2])
        if (need > limits).any():
            raise ValueError(f"A piece of {length} tokens fits no sequence")
        kinds = np.array([*stacks], np.int64).reshape(-1, 3)
        kinds = kinds[(kinds >= need).all(1)]
        # Dimensions weigh as much as this piece and the free room use them.
        products = (kinds / limits) @ (need / limits)
        fullest = iter(np.argsort(products, kind="stable"))
        left = own.tolist()
        while left:
            at = next(fullest, None)
            kind = tuple(kinds[at].tolist()) if at is not None else (capacity.tokens, capacity.documents, capacity.attention)
            if at is not None:
                free = stacks[kind]
            else:
                each = min(capacity.tokens // length, capacity.documents, capacity.attention // length**2)
                free = list(range(opened, opened + -(-len(left) // each)))
                opened += len(free)
            # Having got a piece, a sequence is fuller than the rest and stays the best fit.
            most = min(kind[0] // length, kind[1], kind[2] // length**2)
            while left and free:
                one = free.pop()
                count = min(most, len(left))
                for k in range(count):
                    piece = left.pop()
                    sequence[piece], offset[piece] = one, capacity.tokens - kind[0] + k * length
                now = usable(kind[0] - count * length, kind[1] - count, kind[2] - count * length**2)
                if min(now) > 0:
                    stacks.setdefault(now, []).append(one)
            if at is not None and not free:
                del stacks[kind]
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), together: int = TOGETHER) -> DataFrame:
    """``pieces`` (``length``: 1 up to what a sequence holds) with two more
    columns, ``sequence_id`` and ``offset``: its place in that sequence, without
    gaps from 0 on.

    Pieces are dealt at random into groups of about ``together``, whatever
    documents they come from, and each group is packed on its own. Leave large
    columns such as ids out and join them later.
    """
    groups = -(-pieces.count() // together)
    group = free_name(pieces, "group")
    schema = StructType([*(f for f in pieces.schema if f.name not in ("sequence_id", "offset")), StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def packed(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(own["length"].to_numpy(np.int64), capacity)
        return own.assign(sequence_id=sequence * max(1, groups) + int(key[0]), offset=offset)[schema.names]

    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, groups))))
    return dealt.groupBy(group).applyInPandas(packed, schema)
