"""Serialization and parsing of individual WARC 1.1 (ISO 28500) records."""

import re
from base64 import b32decode
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_LABEL = "sha256:"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")
# A SHA-1 or SHA-256 digest in lowercase, unpadded base32.
_BASE32_DIGEST = re.compile(r"sha1:[a-z2-7]{32}|sha256:[a-z2-7]{52}")


def record_id(*parts: object) -> str:
    """Return a deterministic ID for ``parts``, so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header line. A missing URL becomes ``about:blank``."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def build_http_head(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response of ``payload_bytes`` bytes."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the terminating blank line, and its payload."""
    head, blank_line, payload = block.partition(_BLANK_LINE)
    return head + blank_line, payload


def normalize_digest(stated_digest: str | None) -> str | None:
    """Lowercase a labelled digest. Crawlers write SHA digests in hex or base32; both are returned as hex."""
    digest = (stated_digest or "").lower().rstrip("=")
    if not _BASE32_DIGEST.fullmatch(digest):
        return digest or None
    algorithm, _, value = digest.partition(":")
    return (
        f"{algorithm}:{b32decode(value + '=' * (-len(value) % 8), casefold=True).hex()}"
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with the non-null ``headers``, adding the block's digest and length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": DIGEST_LABEL + sha256(block).hexdigest(),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and block. A malformed record raises ``ValueError``."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} does not end where its length says"
            )
        yield headers, block
