"""Token ids in seekable Zstandard files, from which single documents can be read.

A file holds one Zstandard frame per document: its ids as little-endian unsigned
32-bit integers. Two skippable frames follow: the documents' ids, and the seek
table of the public seekable format, which lists each frame's compressed and
full size and a checksum of its content. ``zstd -d`` turns a file into plain ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm import files
from vidpulse.llm.columns import Carried
from vidpulse.llm.tokens import encoder, tokenizer_path
from vidpulse.session import materialize

DOC_IDS, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("full", "<u4"), ("check", "<u4")])
_NAME = np.dtype([("known", "u1"), ("id", "<i8")])


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    def __init__(self, out, level: int = 3):
        self._out, self._packer = out, zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self._names: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._packer.compress(ids)
        self._out.write(frame)
        self._entries.append((len(frame), len(ids), checksum(ids)))
        self._names.append((doc_id is not None, doc_id or 0))

    def finish(self) -> None:
        names = np.array(self._names, _NAME).tobytes()
        table = np.array(self._entries, _ENTRY).tobytes() + struct.pack("<IBI", len(self._entries), WITH_CHECKSUMS, SEEKABLE)
        self._out.write(struct.pack("<II", DOC_IDS, len(names)) + names + struct.pack("<II", SEEK_TABLE, len(table)) + table)


class TokenFile:
    """Opens a file by its seek table; only the documents asked for are read and decompressed."""

    def __init__(self, file):
        self._file, size = file, file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        table = size - 9 - n * _ENTRY.itemsize
        self._entries = np.frombuffer(file.read_at(n * _ENTRY.itemsize, table), _ENTRY)
        names = np.frombuffer(file.read_at(n * _NAME.itemsize, table - 8 - n * _NAME.itemsize), _NAME)
        self.doc_ids = [int(x["id"]) if x["known"] else None for x in names]
        self.lengths = self._entries["full"].astype(np.int64) // 4
        self._at = np.concatenate(([0], np.cumsum(self._entries["packed"], dtype=np.int64)))

    def ids(self, i: int) -> bytes:
        entry = self._entries[i]
        frame = self._file.read_at(int(entry["packed"]), int(self._at[i]))
        content = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(entry["full"]))
        if checksum(content) != entry["check"]:
            raise ValueError(f"document {self.doc_ids[i]} is damaged")
        return content


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending order of document id; returns the files' ``path``.

    Files follow one another by name. Each document ends with the end-of-text
    id, so null and empty texts are one id long. Documents without an id come
    first; rows that repeat an id stand in the order of a hash of their text.
    ``tokenizer`` is a tokenizer file, which all executors must have.
    """
    path = tokenizer or tokenizer_path()
    source = Carried(docs, id_column, text_column)
    rows = source.df.select(F.col(source.at[id_column]).cast("long").alias("id"), F.col(source.at[text_column]).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(path), None
        for batch in batches:
            if writer is None and batch.num_rows:
                name = files.new_file(folder, ".tokens.zst")
                out = files.create(name)
                writer = TokenFileWriter(out)
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                writer.add(doc_id.as_py(), encode(text.as_py()))
        if writer:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name]})

    # Only ids are sampled to find the ranges; the texts are read once.
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    return materialize(ordered.select("id", "text").mapInArrow(write, "path string"))


def read_token_files(token_files: DataFrame, wanted: set[int] | None = None) -> DataFrame:
    """The documents of some token files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. ``wanted`` names a few
    documents; no others are decompressed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with files.open_at_random(path) as file:
                    yield pa.RecordBatch.from_pydict({"path": [path], "n": [int(TokenFile(file).lengths.sum())]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_at_random(row["path"]) as file:
                    tokens = TokenFile(file)
                    starts = row["before"] + np.concatenate(([0], np.cumsum(tokens.lengths)))
                    chosen = [i for i, doc_id in enumerate(tokens.doc_ids) if wanted is None or doc_id in wanted]
                    for some in range(0, len(chosen), 256):
                        part = chosen[some : some + 256]
                        columns = [pa.array([tokens.doc_ids[i] for i in part], pa.int64()), pa.array(starts[part], pa.int64()), pa.array([tokens.ids(i) for i in part], pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    n = max(1, min(token_files.count(), 20_000))
    counted = materialize(token_files.repartition(n).mapInArrow(count, "path string, n long"))
    # One row per file: what stands in the files before it.
    before = F.coalesce(F.sum("n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counted.withColumn("before", before).repartition(n).mapInArrow(read, "doc_id long, start long, ids binary")
