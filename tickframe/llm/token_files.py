"""Token counts of the documents in flat token files.

Such a file is one long run of token ids with an end-of-document id after each
document, and no index. Files are cut into blocks that are searched side by side;
a running pass over the blocks' last separators then joins the documents that
cross from one block into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def count_tokens(files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents of flat token files, read with Spark's ``binaryFile`` source
    (path, content); ids are little-endian and ``token_bytes`` (1, 2, 4 or 8) wide.

    Returns path, document (its place in the file, from 0), first_token and
    n_tokens, without the separator. Two separators in a row enclose a document
    of 0 tokens. Tokens after the last separator count as one more document;
    bytes that do not fill a token are left out. Empty files have no documents.
    """
    size = block_tokens * token_bytes
    tokens = F.floor(F.octet_length("content") / token_bytes).cast("long")
    blocks = (
        files.select("path", "content", tokens.alias("tokens"))
        .where("tokens > 0")
        .select("path", "tokens", "content", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens).cast("int"))).alias("block"))
        .select("path", "tokens", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("ids"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for tokens, block, data in zip(*(batch.column(c) for c in ("tokens", "block", "ids"))):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                ids = data[: len(data) // token_bytes * token_bytes].view(f"<u{token_bytes}")
                found = np.flatnonzero(ids == separator) + block.as_py() * block_tokens
                # The end of the file ends the last document, unless a separator did.
                if (block.as_py() + 1) * block_tokens >= tokens.as_py() and ids[-1] != separator:
                    found = np.append(found, tokens.as_py())
                ends.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("block"), pa.array(ends, pa.list_(pa.int64()))], ["path", "block", "ends"])

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.mapInArrow(search, "path string, block int, ends array<long>").where("size(ends) > 0").select(
        "path",
        "ends",
        F.coalesce(F.max(F.element_at("ends", -1)).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
    )
    starts = F.concat(F.array("last_end"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    return stitched.select("path", "documents", F.posexplode(F.arrays_zip(starts.alias("before"), F.col("ends").alias("end"))).alias("place", "span")).select(
        "path", (F.col("documents") + F.col("place")).alias("document"), (F.col("span.before") + 1).alias("first_token"), (F.col("span.end") - F.col("span.before") - 1).alias("n_tokens")
    )
