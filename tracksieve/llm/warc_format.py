"""Serialization and parsing of WARC 1.1 records and ``.warc.zst`` files.

Each file starts with a skippable Zstandard frame containing a dictionary. Every record has its own
frame to allow random access, while the shared dictionary still removes cross-record redundancy.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# A skippable frame header holds a magic number and a length; this magic marks the dictionary.
_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D
_READ_CHUNK_BYTES = 2**14

_DOUBLE_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else _UNKNOWN_URI


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tracksieve\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None = None,
    original_url: str | None = None,
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``original_id`` is set."""
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, original_url, digest, date),
            "WARC-Refers-To-Target-URI": _encode_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    return _serialize_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _DOUBLE_CRLF
        + (b"" if is_revisit else payload),
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_DOUBLE_CRLF)
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def parse_page(record: bytes) -> dict | None:
    """Parse a response or revisit record, or return None for other types. Raise if corrupt."""
    fields, body = _split_headers(record)
    record_type = fields["warc-type"]
    record_id = fields["warc-record-id"]
    length = int(fields["content-length"])
    if body[length:] != _DOUBLE_CRLF:
        raise ValueError(f"record {record_id} does not have its stated length")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[:length])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if record_type == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {record_id} does not have its stated digest"
        )
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["warc-target-uri"] == _UNKNOWN_URI
            else fields["warc-target-uri"]
        ),
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers["content-length"])
            if record_type == "revisit"
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if record_type == "revisit" else payload,
    }


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that starts a file and holds the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict:
    magic, length = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    content = file.read(length)
    is_compressed = content.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(content) if is_compressed else content
    )


def read_records(
    file: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, record)`` pairs from a newly opened file, from ``offset`` if given."""
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
    position = file.tell() if offset is None else file.seek(offset)
    pending = file.read(_READ_CHUNK_BYTES)
    while pending:
        frame = decompressor.decompressobj()
        start = position
        parts = []
        while not frame.eof:
            if not pending:
                raise EOFError(f"the archive ends inside the record at byte {start}")
            parts.append(frame.decompress(pending))
            position += len(pending) - len(frame.unused_data)
            pending = frame.unused_data or file.read(_READ_CHUNK_BYTES)
        yield start, b"".join(parts)
