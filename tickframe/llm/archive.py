"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the compression dictionary of
all records after it, as the format for ``.warc.zst`` files prescribes. Archives
are written by Spark's own file writer, so they are committed task by task and can
lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame, which decoders pass over, ends each record.
END_OF_FRAME = "P*M\x18\0\0\0\0"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str) -> str:
    """Header values hold no line ends; they are percent-encoded."""
    return value.replace("\r", "%0D").replace("\n", "%0A").strip()


def build_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the record ``refers_to``
    with the HTTP headers alone."""
    block = HTTP_HEAD.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_one_line(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(uri or ""),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{_one_line(refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Take a record apart; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    found = {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
    }
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]
    if not version.startswith("WARC/1."):
        return found | {"problem": "not a WARC record"}
    if missing:
        return found | {"problem": f"no {', '.join(missing)}"}
    length = fields["content-length"]
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        return found | {"problem": "Content-Length does not match the block"}
    block = rest[: int(length)]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if found["record_type"] == "revisit":
        sizes = [line.split(b":")[1].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return found | {"payload_digest": stated, "payload_bytes": int(sizes[0]) if sizes and sizes[0].isdigit() else None}
    digest = digest_of(payload)
    return found | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload, "problem": "payload digest differs" if stated not in (None, digest) else None}


def _dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """The leading frame; empty if there is too little to learn from."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return struct.pack("<II", DICTIONARY_MAGIC, 0), None
    content = zstandard.ZstdCompressor(level=9).compress(dictionary.as_bytes())
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content, dictionary


def _frames(records: Iterator[bytes], per_archive: int) -> Iterator[bytes]:
    """A dictionary frame and ``per_archive - 1`` records, again and again. The
    dictionary is trained on the first records of its archive."""
    more = True
    while more:
        held, size, count = [], 0, 0
        for record in records:
            held.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES or len(held) == per_archive - 1:
                break
        else:
            more = False
        if not held:
            return
        frame, dictionary = _dictionary_frame(held)
        yield frame
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in held:
            yield packer.compress(record)
        for count, record in zip(range(len(held), per_archive - 1), records):
            yield packer.compress(record)


def write_archives(records: DataFrame, path: str, per_archive: int = 1000) -> None:
    """Write ``records`` (record_id, target_uri, payload, refers_to) as archives
    of at most ``per_archive`` frames. A NULL payload is empty, a NULL refers_to
    makes a response, any other a revisit."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def built():
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to"))):
                    record_id, uri, payload, refers_to = (x.as_py() for x in row)
                    yield build_record(record_id or "", uri, payload or b"", refers_to, date)

        held, size = [], 0
        for frame in _frames(built(), per_archive):
            held.append(frame)
            size += len(frame)
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    frames = records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", END_OF_FRAME).option("maxRecordsPerFile", per_archive).text(path)


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at ``at`` ends: its blocks state their sizes."""
    end = at + zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        head = int.from_bytes(data[end : end + 3], "little")
        if end + 3 > len(data):
            raise ValueError("a frame is cut off")
        last, repeated = bool(head & 1), head >> 1 & 3 == 1
        end += 3 + (1 if repeated else head >> 3)
    end += 4 * (data[at + 4] >> 2 & 1)
    if end > len(data):
        raise ValueError("a frame is cut off")
    return end


def read_archive(data: bytes) -> Iterator[dict]:
    """Every record of one archive, decoded frame by frame. A frame that cannot
    be decoded gives a row with a ``problem``; so does what follows a cut."""
    view, at, dictionary = memoryview(data), 0, None
    if data[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        content = bytes(view[8:at])
        if content[:4] == FRAME_MAGIC:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at >= 8 and struct.unpack_from("<I", data, at)[0] >> 4 == DICTIONARY_MAGIC >> 4:
            at += 8 + struct.unpack_from("<I", data, at + 4)[0]
            continue
        try:
            if data[at : at + 4] != FRAME_MAGIC:
                raise ValueError("no frame where one should begin")
            end = frame_end(view, at)
        except (ValueError, zstandard.ZstdError) as error:
            yield {"problem": str(error)}
            return
        try:
            yield parse_record(unpacker.decompressobj().decompress(view[at:end]))
        except zstandard.ZstdError as error:
            yield {"problem": str(error)}
        at = end


def read_archives(source: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives read with Spark's ``binaryFile`` source. Without
    ``payloads`` that column stays NULL; digests and lengths are checked anyway."""
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in read_archive(content.as_py()):
                    rows.append([row.get(n) if payloads or n != "payload" else None for n in names])
                columns = list(zip(*rows)) or [()] * len(names)
                kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
                yield pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, columns)], names)

    return source.select("content").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``. Of pages with equal
    payloads the one with the smallest page_id keeps it, the others revisit it."""
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    named = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = rows.join(first, "digest").select(
        named("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload", F.when(F.col("page_id") != F.col("first_id"), named("first_id")).alias("refers_to")
    )
    write_archives(records, path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back and return one row per page:
    page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id) and
    problem (NULL for a sound record). A NULL html is an empty payload; a page
    without an id is archived as a response of its own."""
    path = new_work_dir(pages.sparkSession, "archives")
    archive_pages(pages, path)
    records = read_archives(pages.sparkSession.read.format("binaryFile").load(path), payloads=False)
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")
