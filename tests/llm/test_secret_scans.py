"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import random
import re
from hashlib import sha256

import pytest

from cashloom.llm.queries import secret_scans
from cashloom.llm.secret_scans import (
    Ownership,
    find_secrets,
    redact_secrets,
    scan_documents,
)
from tests.comparing import rows
from tests.llm.corpus import documents
from tests.plans import recorded_plans

OWNERSHIP = Ownership("source", "lang", example_owners=3, example_repositories=4)
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "0123456789ABCDEF"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def test_base_spans_match_reference_regex_search(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
        "abc",
        "AKIA",
        "to\u212aen",
        HEX,
        ACCESS,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += [
        None,
        "",
        HEX,
        HEX[1:],
        ACCESS[:-1],
        "token=token: abcdefgh",
        f"😀 token={HEX} " * 4000,
    ]
    records = [*enumerate(texts), (202, HEX), (None, f"x {HEX}"), (None, "none")]

    scanned_rows = scan_documents(documents(spark, records), OWNERSHIP).collect()
    actual = [
        (row.doc_id, [tuple(finding)[:4] for finding in row.findings])
        for row in scanned_rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, reference_spans(text)) for doc_id, text in records), key=str
    )


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    expected_spans = {
        "password=abcdef": "assign:0:15",
        "password=abcde": "",
        f'😀 "API_Key" : "{HEX}"': "assign:3:39,hex:15:39",
        f"{ACCESS} token=no secret:{ACCESS}": "access:0:20,assign:30:57,access:37:57",
        f"{HEX}apikey=ghijkl": "hex:0:25,assign:24:37",
    }
    documents(spark, enumerate(expected_spans)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scanned_df = secret_scans(spark, str(tmp_path))
    assert rows(
        scanned_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == [
        (
            doc_id,
            *map(spans.count, REFERENCE_PATTERNS),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in enumerate(expected_spans.values())
    ]


def test_findings_include_value_start_offset(spark):
    docs_df = documents(spark, [(1, f"😀 token = '{HEX}' db://admin:hunter22@host")])
    [scanned_row] = scan_documents(docs_df, OWNERSHIP).collect()
    assert [
        (finding.kind, finding.start, finding.value_start, finding.end)
        for finding in scanned_row.findings
    ] == [
        ("assign", 2, 11, 35),
        ("hex", 11, 11, 35),
        ("url_password", 48, 48, 56),
    ]


def test_verdicts_count_distinct_owners_and_repositories_not_occurrences(spark):
    locations_by_secret = {
        "wide1234": [("a", "en"), ("a", "de"), ("b", "en"), (None, None)],
        "mine1234": [("a", "en")] * 50 + [("a", "de"), ("a", "fr"), ("a", None)],
        "ours1234": [("a", "en"), ("b", "en"), ("c", "en")],
        "changeme": [("a", "en")],
        "aaaaaaaa": [("a", "en")],
    }
    records = [
        (f"password={secret}", *location)
        for secret, locations in locations_by_secret.items()
        for location in locations
    ]
    findings_df = find_secrets(
        documents(spark, [(doc_id, *record) for doc_id, record in enumerate(records)]),
        OWNERSHIP,
    )
    assert rows(
        findings_df.groupBy("verdict", "n_owners", "n_repositories").count()
    ) == [
        ("example", 3, 4, 4),
        ("live", 1, 4, 53),
        ("placeholder", 1, 1, 2),
        ("shared", 3, 3, 3),
    ]


MASKING_CASES = {
    f'😀 token = "{HEX}" and {ACCESS}': '😀 token = "[SECRET]" and [SECRET]',
    f"secret=x{HEX}a-{HEX}b.z\ufeff end": "secret=[SECRET]\ufeff end",
    "see db://admin:hunter22@host/x": "see db://admin:[SECRET]@host/x",
    "use " + "ghp_" + "MadeUp0123456789MadeUp01": "use [SECRET]",
    "bearer eyJ" + "madeup012.eyJ" + "madeup345.madeup678!": "bearer [SECRET]!",
    "PRIVATE KEY-----\n"
    + "TWFkZSB1cA+/\n" * 4
    + "-----END": "PRIVATE KEY-----\n[SECRET]\n-----END",
    "password=changeme": "password=changeme",
    "": "",
    None: None,
}


def test_redacts_secrets_without_python_udfs_and_preserves_other_data(spark):
    example_records = [
        (100 + i, "token=wide1234", f"owner{i}", "en", -1) for i in range(4)
    ]
    records = [
        (doc_id, text, "a", "en", -1) for doc_id, text in enumerate(MASKING_CASES)
    ]
    records += [records[0], (None, records[2][1], None, None, -1), *example_records]
    docs_df = documents(spark, records)
    with recorded_plans() as plans:
        redacted_df = redact_secrets(docs_df, OWNERSHIP, length_column="n_chars")
        result = redacted_df.collect()

    def make_expected_row(doc_id, text, *rest):
        masked = MASKING_CASES.get(text, text)
        return doc_id, masked, *rest[:2], -1 if masked == text else len(masked)

    assert redacted_df.dtypes == docs_df.dtypes
    assert sorted((tuple(row)[:5] for row in result), key=str) == sorted(
        (make_expected_row(*row) for row in records), key=str
    )
    assert {value for row in result for value in tuple(row)[5:]} == {"decoy"}
    assert not re.search("Python|Pandas|InArrow", "".join(plans))


@pytest.mark.parametrize("operator", [scan_documents, redact_secrets])
def test_empty_table(spark, operator):
    assert operator(documents(spark), OWNERSHIP).collect() == []
