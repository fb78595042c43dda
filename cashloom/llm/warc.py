"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records that reference it.

Only headers are shuffled by digest. Tasks stream records to and from the archives, so a folder must be one
that PyArrow can open on every executor, such as HDFS, S3, GCS or a shared mount.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashloom.errors import JobRejectedError
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.llm.batches import SLICE_BYTES, iter_slices
from cashloom.llm.warc_records import (
    DIGEST_LABEL,
    REVISIT_PROFILE,
    format_record,
    build_http_head,
    read_records,
    record_id,
    split_http,
    normalize_digest,
    sanitize_target_uri,
)
from cashloom.operators.joins import semi_join, lookup_join
from cashloom.sources.files import Folder
from cashloom.sources.outputs import write_table
from cashloom.sources.scratch import save, save_with_metrics

RECORD_COLUMNS = (
    "archive string, record_id string, record_type string, page_id bigint, url string, captured_at string,"
    " refers_to_record string, stated_digest string, payload_digest string, payload_bytes bigint"
)
CONTENT_COLUMNS = "capture_headers map<string, string>, head binary, payload binary"
# Headers that describe how a page was captured and cannot be regenerated when its record is rewritten.
CAPTURE_HEADERS = (
    "Content-Type",
    "WARC-IP-Address",
    "WARC-Identified-Payload-Type",
    "WARC-Truncated",
)

# Identifies a capture. Among duplicates, the capture that sorts first keeps the payload.
_CAPTURE_SORT_KEY = "struct(page_id IS NULL AS unnumbered, page_id, captured_at, url)"
_GZIP_LEVEL = 4


def assign_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return one capture per row of ``pages`` (page_id, url, html), with either a ``payload`` or a ``revisit``.

    Among identical payloads of at least ``min_bytes``, the row with the lowest ``page_id``, then ``url``, keeps its
    ``payload``. The others get a null payload and a ``revisit`` struct with the original's ID and URL and the
    payload's digest and size. Null HTML is an empty payload. Exact duplicate rows get the same result, rows that
    share only an ID are evaluated separately by payload, and a row without an ID always keeps its payload.
    """
    captures = pages.select(
        *named_columns(
            page_id="bigint(page_id)", url="string(url)", captured_at="string(NULL)"
        ),
        *named_columns(payload="binary(coalesce(string(html), ''))"),
    )
    keyed = derive_columns(
        captures, capture=_CAPTURE_SORT_KEY, content="xxhash64(payload)"
    )
    headers = keyed.where("page_id IS NOT NULL").select(
        "capture",
        "content",
        *named_columns(
            digest="sha2(payload, 256)", bytes="bigint(length(payload))", stored="true"
        ),
    )
    return _replace_duplicates_with_revisits(keyed, save(headers), min_bytes)


def _replace_duplicates_with_revisits(
    captures: DataFrame, headers: DataFrame, min_bytes: int
) -> DataFrame:
    """Replace each duplicate capture's ``payload`` with a ``revisit``, using only ``headers`` to find duplicates.

    ``capture`` and ``content`` are the join keys between headers and captures. Only a capture that contains its
    payload (``stored``) can be the original for a ``digest``.
    """
    originals = headers.groupBy("digest").agg(
        *named_columns(original="min(if(stored, capture, NULL))", holders="count(*)")
    )
    candidates = lookup_join(
        headers, originals.where("holders > 1"), ["digest"], "inner"
    )
    duplicates = candidates.where(
        f"NOT stored OR (bytes >= {min_bytes} AND capture > original)"
    )
    revisits = duplicates.groupBy("capture", "content").agg(
        *named_columns(
            revisit="min(struct(original.page_id, original.url, original.captured_at, digest, bytes))"
        )
    )
    joined = captures.join(save(revisits), ["capture", "content"], "left").drop(
        "capture", "content"
    )
    return derive_columns(joined, payload="if(revisit IS NULL, payload, NULL)")


def _format_capture_record(capture: dict, default_date: str) -> bytes:
    """Serialize a capture as a response or revisit record, regenerating its ID, digests, lengths and references."""
    payload = capture["payload"]
    revisit = capture["revisit"]
    record_type = "revisit" if revisit else "response"
    date = capture["captured_at"] or default_date
    digest, size = (
        (revisit["digest"], revisit["bytes"])
        if revisit
        else (sha256(payload).hexdigest(), len(payload))
    )
    http_head = capture.get("head", build_http_head(size))
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id(
            record_type, capture["page_id"], capture["url"], digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": sanitize_target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": DIGEST_LABEL + digest,
        "Content-Type": "application/http; msgtype=response",
        **dict(capture.get("capture_headers", ())),
    }
    if not revisit:
        return format_record(headers, http_head + payload)
    original_date = revisit["captured_at"] or default_date
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(
            "response", revisit["page_id"], revisit["url"], digest, original_date
        ),
        "WARC-Refers-To-Target-URI": sanitize_target_uri(revisit["url"]),
        "WARC-Refers-To-Date": original_date,
        "WARC-Truncated": "length",
    }
    return format_record(headers, http_head)


def _format_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: cashloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for batch_slice in iter_slices(batch, SLICE_BYTES)
        for row in batch_slice.to_pylist()
    )


def _write_partition(
    folder: str, date: str, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one gzip member per record, rolling over to a new file at ``limit`` bytes."""
    filesystem, path = _resolve_filesystem(folder)
    records = (_format_capture_record(capture, date) for capture in _iter_rows(batches))
    for first_record in records:
        filename = f"{uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None
        ) as archive:
            archive.write(
                gzip.compress(
                    _format_warcinfo_record(filename, date), _GZIP_LEVEL, mtime=0
                )
            )
            for count, record in enumerate(chain([first_record], records), 1):
                archive.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
                if (size := archive.tell()) >= limit:
                    break
        yield pa.record_batch(
            {"archive": [f"{folder}/{filename}"], "records": [count], "bytes": [size]}
        )


def write_archives(
    captures: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write the result of ``assign_revisits`` as ``.warc.gz`` files. Undated captures get ``captured_at``, or now.

    Returns the table ``folder/manifest`` (archive, records, bytes), which Spark commits once all tasks have
    succeeded. Every task attempt uses new file names, so a file missing from the manifest is an orphan from a
    failed attempt and must not be read. Fails if the folder already has a manifest. Empty input writes no archives.
    """
    folder_uri = Folder(captures.sparkSession, folder).location()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_batches = partial(_write_partition, folder_uri, date, archive_bytes)
    manifest = captures.mapInArrow(
        lambda batches: write_batches(batches),
        "archive string, records bigint, bytes bigint",
    )
    return write_table(manifest, f"{folder_uri}/manifest")


def _parse_record_metadata(archive: str, headers: dict[str, str], block: bytes) -> dict:
    """Parse a record into a ``RECORD_COLUMNS`` row, validating a response against any declared SHA-256 digest."""
    stated_digest = normalize_digest(headers.get("warc-payload-digest"))
    http_head, payload = split_http(block)
    row = {
        "archive": archive,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "stated_digest": stated_digest,
        "capture_headers": [
            (name, headers[name.lower()])
            for name in CAPTURE_HEADERS
            if name.lower() in headers
        ],
        "head": http_head,
    }
    if row["record_type"] == "revisit":
        return row
    digest = sha256(payload).hexdigest()
    if (
        stated_digest
        and stated_digest.startswith(DIGEST_LABEL)
        and stated_digest != DIGEST_LABEL + digest
    ):
        raise ValueError(
            f"the payload of {row['record_id']} in {archive} does not have its stated digest"
        )
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _read_files(
    arrow_schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_row in _iter_rows(batches):
        filesystem, path = _resolve_filesystem(manifest_row["archive"])
        rows, buffered_bytes = [], 0
        with io.BufferedReader(
            filesystem.open_input_stream(path), SLICE_BYTES
        ) as stream:
            for headers, block in read_records(stream):
                if headers.get("warc-type") in ("response", "revisit"):
                    rows.append(
                        _parse_record_metadata(manifest_row["archive"], headers, block)
                    )
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in each ``archive``, plain or gzipped, as ``RECORD_COLUMNS``.

    With ``payloads``, each record also includes its ``capture_headers`` and HTTP ``head``, and each response its
    ``payload``. Payloads are always validated against any declared SHA-256 digest. A corrupt archive fails the job.
    """
    schema = StructType.fromDDL(
        f"{RECORD_COLUMNS}, {CONTENT_COLUMNS}" if payloads else RECORD_COLUMNS
    )
    arrow_schema = to_arrow_schema(schema)
    archives = manifest.select("archive").repartition(max(manifest.count(), 1))
    return archives.mapInArrow(
        lambda batches: _read_files(arrow_schema, batches), schema
    )


def _resolve_references_by_digest(
    revisits: DataFrame, responses: DataFrame
) -> DataFrame:
    """Resolve each missing or dangling ``refers_to_record`` to the first response with the revisit's digest."""
    response_ids = responses.select(
        *named_columns(refers_to_record="record_id", named_record="record_id")
    ).distinct()
    first_by_digest = responses.groupBy("stated_digest").agg(
        *named_columns(first=f"min(struct({_CAPTURE_SORT_KEY}, record_id))")
    )
    candidates = lookup_join(
        lookup_join(revisits, first_by_digest, ["stated_digest"]),
        response_ids,
        ["refers_to_record"],
    )
    resolved = derive_columns(
        candidates,
        refers_to_record="coalesce(named_record, first.record_id, refers_to_record)",
    )
    return resolved.drop("named_record", "first")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original response, adding that page's ID as ``refers_to``.

    The original is the response that the revisit references. Many crawlers omit the reference; the fallback is the
    first response, by page, date and URL, that declares the same payload digest, in any algorithm. A revisit whose
    response is not in ``records`` keeps nulls. ``records`` is read more than once.
    """
    payload_cols = [
        name
        for name in ("payload_digest", "payload_bytes", "payload")
        if name in records.columns
    ]
    responses, revisits = (
        records.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    resolved = save(
        _resolve_references_by_digest(revisits.drop(*payload_cols), responses)
    )
    originals = responses.select(
        *named_columns(refers_to_record="record_id", refers_to="page_id"), *payload_cols
    )
    referenced = semi_join(originals, resolved, ["refers_to_record"]).dropDuplicates(
        ["refers_to_record"]
    )
    return responses.unionByName(
        lookup_join(resolved, referenced, ["refers_to_record"]),
        allowMissingColumns=True,
    )


def deduplicate_archives(
    manifest: DataFrame, folder: str, min_bytes: int = 100
) -> DataFrame:
    """Deduplicate the records in each ``archive``, from any crawler, into ``folder`` and return the new manifest.

    Among responses with identical payloads of at least ``min_bytes``, the first by page, date and URL is kept. The
    others, and all revisits of any of them, become revisits of that response. Dates, HTTP heads and
    ``CAPTURE_HEADERS`` are preserved; other record types, such as requests, are not copied. The source archives are
    read twice and never modified. If a revisit's response is in none of them, the job is rejected before it writes.
    """
    # The join keys cover every column that determines which payload a record represents.
    key_exprs = {
        "capture": _CAPTURE_SORT_KEY,
        "content": "xxhash64(record_type, payload_digest, refers_to_record, stated_digest)",
    }
    resolved = resolve_revisits(
        derive_columns(save(read_archives(manifest, payloads=False)), **key_exprs)
    )
    metadata_cols = named_columns(
        digest="payload_digest",
        bytes="payload_bytes",
        stored="record_type = 'response'",
    )
    headers, metrics = save_with_metrics(
        resolved.select(*key_exprs, *metadata_cols), dangling="count_if(digest IS NULL)"
    )
    if metrics["dangling"]:
        raise JobRejectedError(
            f"{metrics['dangling']} revisits lack their response: add the archives that they refer to"
        )
    return write_archives(
        _replace_duplicates_with_revisits(
            derive_columns(read_archives(manifest), **key_exprs), headers, min_bytes
        ),
        folder,
    )
