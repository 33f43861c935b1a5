"""The WARC format: records as single gzip members, written one by one and read back as a stream."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def digest_field(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_hex(field: str) -> str:
    """The lower-case hex form of a ``sha1:`` field in base 32."""
    return base64.b32decode(field.removeprefix("sha1:")).hex()


def page_record(record_id: str, date: str, payload: bytes, uri: str | None = None, refers_to: str | None = None) -> bytes:
    """One gzip member with a page's HTTP response, or a revisit without the payload if it refers to another record.

    Both carry the digest of the full payload, and its length in the HTTP header.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if uri:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"WARC-Payload-Digest": digest_field(payload), "WARC-Block-Digest": digest_field(block),
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{name}: {value}" for name, value in fields.items())
    return gzip.compress(head.encode() + END + block + END, 6, mtime=0)


@dataclass
class Record:
    """A record's header fields by lower-case name, its HTTP header fields, its payload and whether digests agree."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes
    verified: bool


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as its bytes arrive."""
    left = b""
    while left or (left := stream.read(CHUNK)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            parts.append(member.decompress(left))
            left = member.unused_data if member.eof else stream.read(CHUNK)
            if not left and not member.eof:
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive from start to end, holding one record at a time.

    A record's block is cut by its content length. Payload and block are held against their digests; a revisit has
    no payload, so only its block is. A record that is cut short or framed wrongly raises ``ValueError``.
    """
    for data in _members(stream):
        head, _, rest = data.partition(END)
        fields = _fields(head)
        size = int(fields.get("content-length", -1))
        if not head.startswith(b"WARC/") or size < 0 or rest[size:] != END:
            raise ValueError("the record's length does not fit its header")
        block = rest[:size]
        http, _, payload = block.partition(END)
        verified = fields.get("warc-block-digest") in (None, digest_field(block))
        if fields.get("warc-type") != "revisit":
            verified &= fields.get("warc-payload-digest") in (None, digest_field(payload))
        yield Record(fields, _fields(http), payload, verified)
