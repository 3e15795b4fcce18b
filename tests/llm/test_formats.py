"""Round trips of web archives and token files, byte ranges and damage included."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from vidpulse.llm import token_files, tokens, warc

PAGES = [
    (1, "http://a.example/x y\r\nEvil: 1", "<p>" + "long " * 300),
    (2, None, "<p>" + "long " * 300),
    (3, "http://c.example/", "short"),
    (4, "http://d.example/", "short"),
    (5, "http://e.example/", None),
    (6, "http://f.example/", "é\r\n\r\nWARC/1.1 é"),
    (None, "http://g.example/", "<p>" + "long " * 300),
    (8, "http://h.example/", "x" * 3_000_000),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string")


@pytest.mark.parametrize("range_bytes", [1 << 20, 97])
def test_archives_round_trip(spark, scratch, range_bytes):
    files = warc.write_archives(pages(spark).repartition(2), scratch)
    found = {r.record_id: r for r in warc.read_archives(files, range_bytes).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        row = found[warc._urn(page_id)]
        payload = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        # Page 2 is the largest known id of the long text; page 1 refers to it.
        assert row.record_type == ("revisit" if page_id == 1 else "response")
        assert row.refers_to == ("<urn:page:2>" if page_id == 1 else None)
        assert row.payload == (None if page_id == 1 else payload)
    assert found["<urn:page:1>"].target_uri == "http://a.example/x%20y%0D%0AEvil:%201"


def test_archives_are_plain_gzip(spark, scratch):
    files = warc.write_archives(pages(spark).coalesce(1), scratch).collect()
    content = b"".join(gzip.open(f.path).read() for f in files)
    assert content.count(b"WARC/1.1\r\n") == len(PAGES)


def test_repeated_ids_give_one_record_a_row(spark, scratch):
    long, other = "<p>" + "long " * 300, "<p>" + "other " * 300
    rows = [(1, "http://a/", long), (1, "http://b/", other), (1, "http://c/", long), (2, "http://d/", long), (3, "http://e/", other)]
    found = warc.read_archives(warc.write_archives(pages(spark, rows), scratch)).collect()
    assert sorted((r.target_uri, r.refers_to) for r in found) == [
        ("http://a/", "<urn:page:2>"),
        ("http://b/", "<urn:page:3>"),
        ("http://c/", "<urn:page:2>"),
        ("http://d/", None),
        ("http://e/", None),
    ]


def test_no_pages(spark, scratch):
    assert warc.read_archives(warc.write_archives(pages(spark, []), scratch)).count() == 0


def test_reader_skips_false_magic():
    """Members whose stored bytes hold the gzip magic, and junk between members (made up for the test)."""

    def stored(content: bytes) -> bytes:
        packer = zlib.compressobj(0, wbits=31)
        return packer.compress(content) + packer.flush()

    inner = stored(b"WARC/1.1\r\ninner")[:-6]
    parts = [stored(b"WARC/1.1\r\n\r\n" + warc.GZIP + inner + bytes(50)), b"\x1f\x8b\x08junk", stored(b"not an archive"), stored(b"WARC/1.1\r\nlast")]
    data = b"".join(parts)
    file = pa.PythonFile(io.BytesIO(data), mode="r")
    whole = list(warc.members(file, 0, len(data)))
    assert [at for at, _ in whole] == [0, len(data) - len(parts[-1])]


DOCS = [(5, "five"), (1, "one two  three"), (None, "no id"), (3, None), (2, ""), (4, "é" * 500), (1, "one again"), (-7, "<|endoftext|> x"), (6, "word " * 20_000)]


def test_token_files_round_trip(spark, scratch):
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, text string, ids int").repartition(3)
    files = token_files.write_token_files(docs, scratch)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    plain = tokens.Encoder(tokens.tokenizer_path())._tokenizer
    expected = sorted((d, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for d, t in DOCS if d is not None)
    assert [r.doc_id for r in found] == [None, *(d for d, _ in expected)]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found[1:]) == expected
    start = 0
    for r in found:
        assert r.start == start
        start += len(r.ids) // 4
    assert [r.start for r in token_files.read_token_files(files, {6}).collect()] == [found[-1].start]


def test_token_file_is_seekable_zstandard_and_detects_damage():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for doc_id in range(3):
        writer.add(doc_id, bytes([doc_id, 0, 0, 0]) * 100)
    writer.finish()
    data = out.getvalue()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(bytes([i, 0, 0, 0]) * 100 for i in range(3))
    assert data[-4:] == b"\xb1\xea\x92\x8f"
    broken = bytearray(data)  # made-up damage inside the first frame
    broken[8] ^= 1
    file = token_files.TokenFile(pa.PythonFile(io.BytesIO(bytes(broken)), mode="r"))
    assert file.ids(1) == bytes([1, 0, 0, 0]) * 100
    with pytest.raises(Exception):
        file.ids(0)


def test_no_documents(spark, scratch):
    assert token_files.read_token_files(token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch)).count() == 0
