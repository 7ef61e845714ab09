"""Tests for WARC reading and writing, using synthetic pages and simulated record corruption."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    table,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows
from tillbook.llm import queries, warc_format
from tillbook.llm.warc import read_archives, write_archives
from tillbook.llm.warc_format import build_gzip_member, read_records

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_member(block, **fields):
    return build_gzip_member({"WARC-Type": "resource", **fields}, block)


def make_modified_member(block, old, new):
    return gzip.compress(gzip.decompress(make_warc_member(block)).replace(old, new))


def read(*parts):
    return list(read_records(io.BytesIO(b"".join(parts))))


def test_query_matches_reference_sql(spark, corpus):
    assert_query_matches_sql(spark, queries.warc_round_trip, corpus)


@pytest.mark.parametrize("least", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, least):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "é" * 2_000_000,
    ]
    pages = [*enumerate(texts * 2 + ["a hot page"] * 300, -3)]
    pages += [(1, "one"), (None, "a hot page"), (None, "?")]
    first_id_by_payload, expected = {}, []
    for page_id, text in pages:
        payload = (text or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = first_id != page_id and len(payload) >= least
        content = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        expected.append((page_id, len(payload), digest, *content, None))

    archive_dir = str(tmp_path / "odd name%20")
    with as_if_huge(spark):
        pages_df = table(
            spark, [(page_id, None, text) for page_id, text in pages], PAGE_SCHEMA
        )
        manifest = write_archives(
            with_clashing_columns(pages_df), archive_dir, least
        ).collect()
    columns = "page_id payload_bytes payload_digest record_type refers_to payload fault".split()
    assert_same_rows(read_archives(spark, archive_dir).select(*columns), expected)
    assert sum(file.records for file in manifest) == len(pages)


def test_writes_each_record_as_standard_gzip_member(spark, out):
    pages = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", "same"),
        (2, None, "same"),
    ]
    write_archives(table(spark, pages, PAGE_SCHEMA).coalesce(1), out)
    response, revisit = read_archives(spark, out).orderBy("page_id").collect()
    assert response.url == "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    assert revisit.url == "about:blank"
    (archive,) = Path(out).glob("*.warc.gz")
    last_record = gzip.decompress(archive.read_bytes()[revisit.offset :])
    assert last_record.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
    assert f"WARC-Refers-To: {response.record_id}\r\n".encode() in last_record
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGE_SCHEMA), out)


def test_empty_input_and_failed_attempt_file_yield_no_records(spark, out):
    assert write_archives(table(spark, [], PAGE_SCHEMA), out).collect() == []
    Path(out, "_part-000000.warc.gz.attempt").write_bytes(make_warc_member(b"half"))
    assert read_archives(spark, out).collect() == []


@pytest.mark.parametrize("step", [1, 7, 4096])
def test_reads_complete_records_with_any_buffer_size(monkeypatch, step):
    monkeypatch.setattr(warc_format, "READ_BYTES", step)
    monkeypatch.setattr(warc_format, "INFLATE_BYTES", step)
    blocks = [b"", random.Random(0).randbytes(9000), b"a" * 20_000, b"\r\n\r\n"]
    members = [make_warc_member(block) for block in blocks]
    offsets = [sum(map(len, members[:index])) for index in range(len(members))]
    actual = [
        (record.offset, record.payload, record.fault) for record in read(*members)
    ]
    assert actual == [(offset, block, None) for offset, block in zip(offsets, blocks)]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_modified_member(b"middle", b"middle", b"muddle"), "block digest"),
        (
            make_warc_member(b"middle", **{"WARC-Payload-Digest": "sha1:" + "A" * 32}),
            "payload digest",
        ),
        (
            make_modified_member(b"middle", b"Length: 6", b"Length: 5"),
            "Content-Length says",
        ),
        (
            make_modified_member(b"middle", b"Length: 6", b"Length: 99"),
            "ends inside its record",
        ),
        (
            make_modified_member(b"middle", b"Length: 6", b"Length: six"),
            "no WARC header",
        ),
        (make_warc_member(b"middle")[:-8] + bytes(8), "data check"),
        (b"no gzip at all", "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, fault):
    first, middle, last = read(
        make_warc_member(b"first"), damaged, make_warc_member(b"last")
    )
    assert fault in middle.fault
    assert (first.payload, first.fault, last.payload, last.fault) == (
        b"first",
        None,
        b"last",
        None,
    )


def test_reports_truncated_file():
    complete, truncated = read(
        make_warc_member(b"whole"), make_warc_member(b"cut off")[:-3]
    )
    assert complete.fault is None and "ends inside a gzip member" in truncated.fault


def test_parses_hex_digests_folded_headers_and_multi_record_members():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest: SHA-256:{digest}\r\nNote: a\r\n\tb\r\ncontent-length:2"
    records = read(gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode() * 2))
    actual = [
        (record.fields["note"], record.payload, record.fault) for record in records
    ]
    assert actual == [("a b", b"hi", None)] * 2
