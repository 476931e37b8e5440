"""WARC archives in Zstandard: one frame for each record, with a shared dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.session import materialize

DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
ARCHIVE_BYTES = 64 << 20
FEED = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload`` (null html: empty), ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest ``page_id`` is stored and the others refer to it; ``refers_to`` is
    null for stored pages.  Pages without an id are all stored.  The choice is
    a partial aggregation, so a payload that many pages share is no hot group.
    """
    keyed = pages.select("page_id", F.coalesce(F.col("url"), F.lit("")).alias("url"),
                         F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"))
    keyed = keyed.withColumn("sha1", F.unhex(F.sha1("payload")))
    stored = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return (keyed.join(stored, "sha1", "left")
            .withColumn("refers_to", F.when((F.col("page_id") < F.col("stored_id")) & (F.octet_length("payload") >= min_bytes), F.col("stored_id")))
            .select("page_id", "url", "payload", "refers_to"))


def record_bytes(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        # A line break inside a URL would end the header field.
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive_bytes(records: list[bytes], dictionary_bytes: int = 16_384) -> bytes:
    """Compress records, each in a frame of its own, after a skippable frame with a dictionary trained on them."""
    import zstandard

    sample = [r[:8192] for r in records[:: max(1, len(records) // 500)]]
    try:
        shared = zstandard.train_dictionary(dictionary_bytes, sample)
    except zstandard.ZstdError:  # too few or too small records to train on
        shared = zstandard.ZstdCompressionDict(b"", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw = shared.as_bytes()
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared if raw else None)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(raw)), raw, *map(packer.compress, records)])


def _store(folder: str, data: bytes) -> str:
    """Write one archive under a name of its own in shared storage; returns the name."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder if urlsplit(folder).scheme else f"file://{folder}")
    name = f"pages-{uuid.uuid4().hex}.warc.zst"
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return name


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, payload, refers_to) as archives in ``folder``.

    They are written at once; returns their names.  A task that runs twice leaves archives that
    no result names; read only those that are named.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for batch in batches:
            for page, url, payload, refers in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                records.append(record_bytes(None if pd.isna(page) else int(page), url, bytes(payload), None if pd.isna(refers) else int(refers)))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"archive": [_store(folder, archive_bytes(records))]})
                    records, size = [], 0
        if records:
            yield pd.DataFrame({"archive": [_store(folder, archive_bytes(records))]})

    # Ids as text: pandas would turn integers beside nulls into floats.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    return materialize(pages.withColumns(ids).mapInPandas(run, "archive string"))


def frames(data: bytes) -> Iterator[bytes]:
    """Records of one archive, decoded frame by frame; skippable frames after the first are passed over."""
    import zstandard

    view, at, shared = memoryview(data), 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        raw = data[8:at]
        if raw[:4] == FRAME:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        shared = zstandard.ZstdCompressionDict(raw) if raw else None
    reader = zstandard.ZstdDecompressor(dict_data=shared)
    while at < len(data):
        if len(data) - at >= 8 and struct.unpack_from("<I", data, at)[0] & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + struct.unpack_from("<I", data, at + 4)[0]
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("archive ends inside a frame")
            fed = view[at:at + FEED]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of one record; raises ValueError where a header or a length is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("record has no WARC header")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields):
        raise ValueError(f"record lacks {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("record length differs from its header")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    sent = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in http.decode("latin-1").split("\r\n")[1:])}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    length = int(sent.get("content-length", len(payload)))
    if fields["warc-type"] == "response" and (length != len(payload) or digest and digest != payload_digest(payload)):
        raise ValueError("payload differs from its length or digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
        "payload_digest": digest or None, "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": length, "payload": payload if fields["warc-type"] == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str, names: DataFrame | None = None) -> DataFrame:
    """One row for each record of the ``.warc.zst`` files in ``folder``, or of those in ``names`` (archive).

    Where ``names`` is empty, as for a table without pages, there are no rows
    and the folder need not exist.
    """
    if names is not None and names.isEmpty():
        return spark.createDataFrame([], RECORD)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path", "content")
    if names is not None:
        files = files.withColumn("archive", F.element_at(F.split("path", "/"), -1)).join(names, "archive", "left_semi")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for record in frames(bytes(data)):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= 8 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return files.select("content").mapInPandas(run, RECORD)
