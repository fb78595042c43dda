import gzip
import io
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1, sha256

import pytest
from pyspark.errors import AnalysisException, PythonException

from cashloom.errors import JobRejectedError
from cashloom.llm.warc import (
    assign_revisits,
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from cashloom.llm.warc_records import format_record, build_http_head, read_records
from tests.comparing import rows
from tests.llm.corpus import make_df, random_text

# Synthetic test data, including a payload that mimics a WARC record and a URL that attempts header injection.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + random_text(1)
PAGES = [
    (5, "http://a.example/5", WARC_LIKE_PAYLOAD),
    (2, "http://a.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (9, None, WARC_LIKE_PAYLOAD),
    (9, None, WARC_LIKE_PAYLOAD),
    (None, "http://a.example/none", WARC_LIKE_PAYLOAD),
    *((page_id, "http://b.example/", "é" * 50) for page_id in (10, 11)),
    *((page_id, "http://c.example/", "x" * 99) for page_id in (12, 13)),
    (14, "", None),
    (15, "http://d.example/", ""),
    *((page_id, "http://e.example/", random_text(2, 400_000)) for page_id in (16, 17)),
]
ORIGINAL_PAGE_IDS = {5: 2, 9: 2, 11: 10, 17: 16}


def pages(spark, records=()):
    return make_df(
        spark, "page_id bigint, url string, html string", records, partitions=2
    )


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    captures_df = assign_revisits(pages(spark, PAGES))
    return archive_dir, write_archives(
        captures_df,
        str(archive_dir),
        datetime(2026, 1, 2, tzinfo=UTC),
        archive_bytes=1000,
    )


def test_round_trip_restores_every_payload(archived):
    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        original_id = ORIGINAL_PAGE_IDS.get(page_id)
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            record_type,
            original_id,
            len(payload),
            sha256(payload).hexdigest(),
            payload,
        )

    records_df = resolve_revisits(read_archives(archived[1]))
    actual = rows(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert actual == sorted(
        (build_expected_row(*page) for page in PAGES), key=lambda row: row[0] or 0
    )


def test_writes_standard_warc_and_omits_revisit_payloads(archived):
    archive_dir, manifest_df = archived
    files = [
        list(read_records(io.BytesIO(gzip.decompress(path.read_bytes()))))
        for path in archive_dir.glob("*.warc.gz")
    ]
    assert rows(manifest_df, "count(*)", "sum(records)") == [(len(files), len(PAGES))]
    assert len(files) > 2 and all(
        records[0][0]["warc-type"] == "warcinfo" for records in files
    )

    records_by_id = {
        headers["warc-record-id"]: (headers, block)
        for records in files
        for headers, block in records
    }
    revisits = [
        record
        for record in records_by_id.values()
        if record[0]["warc-type"] == "revisit"
    ]
    assert len(revisits) == len(ORIGINAL_PAGE_IDS)
    for headers, block in revisits:
        original_headers, _ = records_by_id[headers["warc-refers-to"]]
        assert headers["warc-payload-digest"] == original_headers["warc-payload-digest"]
        assert (
            headers["warc-refers-to-target-uri"] == original_headers["warc-target-uri"]
        )
        assert (
            headers["warc-refers-to-date"]
            == original_headers["warc-date"]
            == "2026-01-02T00:00:00Z"
        )
        assert (
            headers["warc-block-digest"] == f"sha256:{sha256(block).hexdigest()}"
            and len(block) < 100
        )


def test_duplicate_page_ids_preserve_distinct_payloads(spark):
    duplicate_html = random_text(3)
    unique_html = random_text(4)
    captures_df = assign_revisits(
        pages(
            spark,
            [
                (1, "a", duplicate_html),
                (2, "b", duplicate_html),
                (2, "b", unique_html),
                (1, "c", duplicate_html),
            ],
        )
    )
    assert set(
        rows(
            captures_df, "page_id", "url", "string(payload)", "revisit.url AS original"
        )
    ) == {
        (1, "a", duplicate_html, None),
        (1, "c", None, "a"),
        (2, "b", None, "a"),
        (2, "b", unique_html, None),
    }


ARTICLE, NOTICE = random_text(5).encode(), b"gone"
HTTP_HEAD = b"HTTP/1.1 404 Not Found\r\nServer: example\r\n\r\n"


def make_third_party_record(record_type, day, payload, algorithm=sha1, refers_to=None):
    """Build a synthetic WARC record as a third-party crawler would, with a Base32 digest and no page ID."""
    digest = (
        algorithm
        and f"{algorithm().name}:{b32encode(algorithm(payload).digest()).decode()}"
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:day:{day}>",
        "WARC-Date": f"2026-03-{day:02}T00:00:00Z",
        "WARC-Target-URI": f"http://f.example/{day}",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Payload-Digest": digest,
        "WARC-Refers-To": refers_to and f"<urn:day:{refers_to}>",
    }
    return format_record(
        headers, HTTP_HEAD + payload if record_type == "response" else HTTP_HEAD
    )


def crawl(spark, archive_dir, *files):
    for index, records in enumerate(files):
        (archive_dir / f"{index}.warc").write_bytes(b"".join(records))
    return make_df(
        spark,
        "archive string",
        [(f"{archive_dir}/{index}.warc",) for index in range(len(files))],
    )


@pytest.fixture(scope="module")
def foreign(spark, tmp_path_factory):
    responses = [
        make_third_party_record("response", 3, ARTICLE),
        make_third_party_record("response", 2, ARTICLE),
    ]
    responses += [
        make_third_party_record("response", 4, ARTICLE, sha256),
        *(make_third_party_record("response", day, NOTICE) for day in (7, 8)),
    ]
    revisits = [
        make_third_party_record("revisit", 1, ARTICLE),
        make_third_party_record("revisit", 5, ARTICLE, algorithm=None, refers_to=4),
    ]
    revisits += [
        make_third_party_record("revisit", 6, ARTICLE, refers_to=30),
        make_third_party_record("revisit", 9, NOTICE, refers_to=8),
    ]
    return crawl(
        spark,
        tmp_path_factory.mktemp("crawl"),
        responses,
        [*revisits, make_third_party_record("request", 10, b"")],
    )


def test_revisit_resolves_by_record_id_or_falls_back_to_earliest_digest_match(foreign):
    revisits_df = resolve_revisits(read_archives(foreign)).filter(
        "record_type = 'revisit'"
    )
    assert rows(revisits_df, "record_id", "refers_to_record", "payload") == [
        ("<urn:day:1>", "<urn:day:2>", ARTICLE),
        ("<urn:day:5>", "<urn:day:4>", ARTICLE),
        ("<urn:day:6>", "<urn:day:2>", ARTICLE),
        ("<urn:day:9>", "<urn:day:8>", NOTICE),
    ]


def test_deduplication_removes_duplicate_payloads_and_preserves_all_captures(
    foreign, tmp_path
):
    records = resolve_revisits(
        read_archives(deduplicate_archives(foreign, str(tmp_path)))
    ).collect()
    day_by_id = {record.record_id: int(record.captured_at[8:10]) for record in records}
    actual = (
        (
            day_by_id[record.record_id],
            day_by_id.get(record.refers_to_record),
            record.payload,
        )
        for record in records
    )
    assert sorted(actual) == [
        (1, 2, ARTICLE),
        (2, None, ARTICLE),
        *((day, 2, ARTICLE) for day in (3, 4, 5, 6)),
        (7, None, NOTICE),
        (8, None, NOTICE),
        (9, 7, NOTICE),
    ]
    assert all(
        record.head == HTTP_HEAD
        and record.capture_headers["WARC-IP-Address"] == "192.0.2.1"
        for record in records
    )


def test_deduplication_rejects_unresolved_revisits(spark, tmp_path):
    manifest_df = crawl(
        spark,
        tmp_path,
        [
            make_third_party_record("response", 1, NOTICE),
            make_third_party_record("revisit", 2, ARTICLE),
        ],
    )
    with pytest.raises(JobRejectedError, match="1 revisits"):
        deduplicate_archives(manifest_df, f"{tmp_path}/rewritten")
    assert not (tmp_path / "rewritten").exists()


def test_archives_are_never_overwritten(spark, archived):
    with pytest.raises(AnalysisException):
        write_archives(assign_revisits(pages(spark)), str(archived[0]))


def test_corrupt_records_raise_errors(spark, tmp_path):
    # Deliberately corrupted for the test.
    record = format_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha256:00"},
        build_http_head(1) + b"x",
    )
    for malformed_record in (record[:-5], b"junk" + record):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(malformed_record)))
    (tmp_path / "a.warc").write_bytes(record)
    with pytest.raises(PythonException, match="stated digest"):
        read_archives(
            make_df(spark, "archive string", [(f"{tmp_path}/a.warc",)])
        ).collect()


def test_handles_empty_input(spark, tmp_path):
    manifest_df = write_archives(assign_revisits(pages(spark)), str(tmp_path))
    assert resolve_revisits(read_archives(manifest_df)).collect() == []
    assert deduplicate_archives(manifest_df, f"{tmp_path}/rewritten").collect() == []
