"""Web archives (WARC 1.1): a writer with revisit records and a reader that splits files."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm import files
from vidpulse.llm.columns import Carried
from vidpulse.session import materialize

GZIP = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_STEP = 1 << 16


def _urn(record_id: object) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def record(record_id: object, uri: str | None, payload: bytes, refers_to: object = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member of its own. With ``refers_to`` it is a revisit, which leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(record_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        # Characters that could end the header line are percent-encoded.
        head.append("WARC-Target-URI: " + quote(uri, safe="%/:=&?~#+!$,;'@()*[]|"))
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", revisit_bytes: int = 1000
) -> DataFrame:
    """Write one record per page, and return the files written: ``path``, ``bytes``, ``records``.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with the
    largest id is written in full and the others refer to it. Equality is
    decided by SHA-256, so no group of pages has to meet in one task. A null
    payload is empty, a null URL is left out, and a page without an id is
    always written in full. Other columns are ignored.
    """
    source = Carried(pages, id_column, url_column, payload_column)
    rows = source.df.select(
        F.col(source.at[id_column]).alias("id"),
        F.col(source.at[url_column]).alias("url"),
        F.coalesce(F.col(source.at[payload_column]).cast("binary"), F.lit(b"")).alias("payload"),
    )
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= revisit_bytes, F.unhex(F.sha2("payload", 256))))
    digests = materialize(rows.where("digest IS NOT NULL AND id IS NOT NULL").select("id", "digest"))
    first = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = materialize(digests.join(first, "digest").where("id != refers_to").distinct())
    joined = rows.join(revisits, ["id", "digest"], "left")  # an id can repeat with other payloads

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, n = files.new_file(folder, ".warc.gz"), 0, 0
        with files.create(path) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))):
                    packed = record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py())
                    out.write(packed)
                    size, n = size + len(packed), n + 1
        if n:
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [n]})

    return materialize(joined.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, bytes long, records long"))


def members(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every WARC record that starts in the bytes from ``start`` up to ``end``.

    Three bytes begin a gzip member, but they also occur inside compressed
    data. So each candidate is decoded, and counts only if it begins with a
    WARC header and its checksum holds. The last record may end beyond ``end``.
    """
    data = file.read_at(end - start + len(GZIP) - 1, start)

    def unpack(at: int) -> tuple[bytes, int] | None:
        unpacker, parts, step = zlib.decompressobj(wbits=31), [], 512
        try:
            while not unpacker.eof:
                piece = data[at : at + step] if at < len(data) else file.read_at(_STEP, start + at)
                if not piece:
                    return None
                parts.append(unpacker.decompress(piece))
                at += len(piece)
                step = _STEP
                if len(parts) == 1 and len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        content = b"".join(parts)
        return (content, at - len(unpacker.unused_data)) if content.startswith(b"WARC/") else None

    at = data.find(GZIP)
    while 0 <= at < end - start:
        found = unpack(at)
        if found:
            yield start + at, found[0]
        at = data.find(GZIP, found[1] if found else at + 1)


def _parse(content: bytes) -> dict[str, object]:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    full = fields.get("warc-type") == "response"
    length = next((int(line.split(b":")[1]) for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")), None)
    said = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": len(payload) if full else length,
        "payload_digest": hashlib.sha1(payload).hexdigest() if full else base64.b32decode(said).hex() if said else None,
        "payload": payload if full else None,
    }


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Every record of some archives, each compressed as a gzip member of its own.

    ``archives`` has ``path`` and ``bytes``. Tasks scan ranges of
    ``range_bytes`` and own the records that start there, so one large file is
    read by many tasks. The digest of a response is computed from its payload;
    a revisit's length and digest are those in its headers.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(starts).alias("start"))
    tasks = ranges.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_at_random(row["path"]) as file:
                    rows, size = [], 0
                    for _, content in members(file, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        rows.append(_parse(content))
                        size += len(content)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return ranges.repartition(max(1, min(tasks, 20_000))).mapInArrow(read, RECORDS)
