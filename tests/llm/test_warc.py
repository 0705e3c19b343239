"""Tests for WARC archive round trips, format compliance and corruption detection."""

import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    prose,
    with_conflicting_columns,
)
from tracksieve.llm import warc, warc_format
from tracksieve.operators import groups
from tracksieve.session import create_small_dataframe


def pages(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        ]
        original_id = (
            min(matching_ids, default=None) if len(payload) >= 100 else page_id
        )
        record_type, refers_to = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = hashlib.sha256(payload).hexdigest()
        yield page_id, record_type, refers_to, len(payload), digest, (
            None if record_type == "revisit" else payload
        )


@pytest.mark.parametrize("broadcast_bytes", [groups.BROADCAST_BYTES, 0])
def test_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 5)
    bodies = [*EDGE_CASE_TEXTS, "é" * 50, "a" * 99, "x\r\n\r\nWARC/1.1\r\n\r\n" * 9]
    bodies += [prose(random.Random(0), 200_000), *["hot" * 40] * 20]
    rows = [(n, f"http://site.example/{n}", html) for n, html in enumerate(bodies * 2)]
    rows += [
        rows[8],
        (None, None, "é" * 50),
        (None, None, "only" * 30),
        (0, "", "other" * 30),
    ]
    archive_dir = f"{tmp_path}/with space"
    settings = warc.ArchiveSettings(archive_bytes=9_000)
    manifest_df = warc.write_archives(pages(spark, rows), archive_dir, settings)
    assert manifest_df.count() > 2
    actual = (
        warc.read_archives(spark, archive_dir)
        .drop("url", "archive", "offset")
        .toArrow()
    )
    assert to_multiset(row.values() for row in actual.to_pylist()) == to_multiset(
        expected_records(rows)
    )


def test_urls_are_escaped_to_prevent_header_injection(spark, tmp_path):
    rows = [(1, "http://a.example/ü b\r\nWARC-Type: revisit", "x"), (2, None, "y")]
    warc.write_archives(pages(spark, rows), str(tmp_path))
    assert sorted(
        warc.read_archives(spark, str(tmp_path)).select("page_id", "url").collect()
    ) == [
        (1, "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"),
        (2, None),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages(spark, rows), str(tmp_path))


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = random.Random(1)
    archive_dir = tmp_path_factory.mktemp("archives")
    html_template = "<html><nav>" + prose(rng, 150) + "</nav><p>{}</p></html>"
    rows = [
        (n, f"http://site.example/{n}", html_template.format(prose(rng, 30)))
        for n in range(300)
    ]
    [manifest_entry] = warc.write_archives(
        pages(spark, rows).coalesce(1), str(archive_dir)
    ).collect()
    return archive_dir, (archive_dir / manifest_entry.archive).read_bytes()


def test_each_record_is_a_zstd_frame_requiring_the_embedded_dictionary(spark, archived):
    archive_dir, content = archived
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    record = warc.read_archives(spark, str(archive_dir)).filter("page_id = 123").first()

    decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
    raw_record = decompressor.decompress(content[record.offset :])
    assert raw_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert raw_record.endswith(record.payload + b"\r\n\r\n")
    frame_size = len(content) - record.offset - len(decompressor.unused_data)
    assert frame_size < len(zstandard.compress(raw_record)) / 2
    assert (
        next(warc_format.read_records(io.BytesIO(content), record.offset))[1]
        == raw_record
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(content[record.offset :])


def test_ignores_orphan_file_from_failed_task_attempt(spark, archived):
    archive_dir, content = archived
    (archive_dir / "stray.warc.zst").write_bytes(content[:-500])
    assert warc.read_archives(spark, str(archive_dir)).count() == 300


def test_corrupt_data_raises_error(archived):
    # The corruption is injected for this test.
    _, content = archived
    with pytest.raises(EOFError):
        list(warc_format.read_records(io.BytesIO(content[:-9])))
    with pytest.raises(zstandard.ZstdError):
        list(warc_format.read_records(io.BytesIO(content[:-4] + b"1234")))
    with pytest.raises(ValueError, match="digest"):
        warc_format.parse_page(
            warc_format.build_page_record("", 1, None, b"zz").replace(b"zz", b"yy")
        )


def test_revisit_record_references_original_record_id():
    original = warc_format.build_page_record("today", 0, "http://a.example", b"same")
    revisit = warc_format.build_page_record(
        "today", 2, None, b"same", 0, "http://a.example"
    )
    record_id = original.split(b"WARC-Record-ID: ")[1].split(b"\r\n")[0]
    assert b"WARC-Refers-To: " + record_id in revisit and b"same" not in revisit


def test_empty_table(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
