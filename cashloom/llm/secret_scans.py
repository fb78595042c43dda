"""Finding credentials, and telling real ones from examples by how many owners hold them.

A key from a manual turns up in the repositories of many unrelated owners, while a leaked one stays with
its owner however often that owner copies it. Everything here runs on built-in expressions, and only
hashes of the candidates leave the task that found them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.expressions import (
    derive_columns,
    literal,
    named_columns,
    quoted,
)
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import save


@dataclass(frozen=True)
class Detector:
    """A pattern whose ``group`` is the candidate and ends where the match ends. Shorter candidates are dropped.

    A finding spans the candidate alone, or with ``whole_match`` also what the pattern takes before it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector("service", r"(?:gh[opsru]_|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        group=1,
        min_length=40,
    ),
    Detector("url_password", r"://[^\s:/@]++:([^\s:/@]++)(?=@)", group=1, min_length=6),
)

# What people write where a credential is to be filled in.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}"
_MIN_DISTINCT_CHARACTERS = 3


@dataclass(frozen=True)
class Ownership:
    """SQL expressions for who holds a document, and how widely held a candidate must be to count as an example.

    A repository is identified within its owner. Null owners count as one owner, and null repositories likewise.
    """

    owner: str
    repository: str
    example_owners: int = 5
    example_repositories: int = 5

    @property
    def row_key(self) -> str:
        """Identifies a row even if its id is null or repeated."""
        return f"struct(bigint(doc_id) AS id, xxhash64(text, {self.owner}, 0, {self.repository}) AS content)"


def find_secrets(
    docs: DataFrame, ownership: Ownership, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """One row per candidate in the whole ``text`` of each document, with the spread of its value over the corpus.

    Columns: ``row_key``, ``doc_id``, ``kind`` and its ``rank`` among the detectors, the span's ``start`` and exclusive
    ``end`` and the candidate's ``value_start`` in code points, ``secret_sha256``, ``n_owners``, ``n_repositories``
    and ``verdict``, which is

    - ``example`` if enough owners and repositories hold the value,
    - ``placeholder`` if it does not look like a credential,
    - ``live`` if one owner holds it, and
    - ``shared`` if a few do.

    Each detector takes its leftmost non-overlapping matches. Null and empty texts have none, and repeated
    rows are reported once.
    """
    candidates = save(_locate_candidates(docs, ownership, detectors))
    holders = candidates.select("secret_sha256", "owner", "repository").distinct()
    per_owner = holders.groupBy("secret_sha256", "owner").agg(
        *named_columns(repositories="count(*)")
    )
    spread = per_owner.groupBy("secret_sha256").agg(
        *named_columns(n_owners="count(*)", n_repositories="sum(repositories)")
    )
    verdict = f"""CASE
        WHEN n_owners >= {ownership.example_owners} AND n_repositories >= {ownership.example_repositories}
        THEN 'example'
        WHEN NOT live_looking THEN 'placeholder'
        WHEN n_owners = 1 THEN 'live'
        ELSE 'shared' END"""
    judged = derive_columns(
        lookup_join(candidates, spread, ["secret_sha256"], "inner"),
        doc_id="row_key.id",
        verdict=verdict,
    )
    return judged.drop("owner", "repository", "live_looking")


def _locate_candidates(
    docs: DataFrame, ownership: Ownership, detectors: Sequence[Detector]
) -> DataFrame:
    """No built-in gives the positions of all matches, so they are summed from the lengths of matches and gaps."""
    texts = docs.select(
        *named_columns(
            row_key=ownership.row_key,
            owner=ownership.owner,
            repository=ownership.repository,
            text="string(text)",
        )
    )
    found = ", ".join(
        _matches_expr(detector, rank) for rank, detector in enumerate(detectors)
    )
    matches = texts.select(
        "row_key", "owner", "repository", expr(f"inline(concat({found}))")
    )
    ends = derive_columns(
        matches.repartition("row_key").distinct(),
        end="sum(advance) OVER (PARTITION BY row_key, rank ORDER BY ordinal)",
    )
    located = derive_columns(
        ends.filter("long_enough"), start="end - span", value_start="end - length"
    )
    return located.drop("ordinal", "advance", "span", "length", "long_enough")


def _matches_expr(detector: Detector, rank: int) -> str:
    """An array that describes each match, including the failing ones, since they too consume text."""
    pattern = literal(detector.pattern)
    steps = f"""zip_with(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),
        (gap, whole) -> named_struct('advance', length(gap) + length(whole), 'matched', length(whole)))"""
    span = "step.matched" if detector.whole_match else "length(value)"
    values = f"""zip_with({steps}, regexp_extract_all(text, {pattern}, {detector.group}),
        (step, value) -> named_struct('advance', step.advance, 'span', {span}, 'value', value))"""
    described = f"""transform(filter({values}, hit -> hit.value IS NOT NULL), (hit, ordinal) -> named_struct(
        'kind', {literal(detector.kind)}, 'rank', {rank}, 'ordinal', ordinal, 'advance', hit.advance,
        'span', hit.span, 'length', length(hit.value), 'long_enough', length(hit.value) >= {detector.min_length},
        'secret_sha256', sha2(hit.value, 256),
        'live_looking', hit.value NOT RLIKE {literal(_PLACEHOLDER)}
            AND size(array_distinct(split(hit.value, ''))) >= {_MIN_DISTINCT_CHARACTERS}))"""
    return f"if(text RLIKE {pattern}, {described}, array())"


def _attach_findings(
    docs: DataFrame, findings: DataFrame, ownership: Ownership, *fields: str
) -> DataFrame:
    """The documents as ``doc``, each with its findings in text order as ``scan.findings``; null if it has none."""
    listed = findings.groupBy("row_key").agg(
        *named_columns(
            findings=f"sort_array(collect_list(struct({', '.join(fields)})))"
        )
    )
    keyed = docs.select(*named_columns(doc="struct(*)", doc_key=ownership.row_key))
    return keyed.join(listed.alias("scan"), expr("doc_key = scan.row_key"), "left")


def scan_documents(
    docs: DataFrame, ownership: Ownership, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """One row per input row, with ``doc_id`` and the array of its ``findings`` by start and then by detector."""
    fields = (
        "start",
        "rank",
        "kind",
        "end",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
        "value_start",
    )
    scanned = _attach_findings(
        docs, find_secrets(docs, ownership, detectors), ownership, *fields
    )
    return scanned.select(
        *named_columns(doc_id="doc_key.id", findings="coalesce(scan.findings, array())")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership,
    detectors: Sequence[Detector] = DETECTORS,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Every row and column of ``docs``, with ``mask`` in place of each live or shared secret in ``text``.

    Overlapping secrets take one mask. Examples, placeholders and the name in an assignment stay, and a null text
    stays null. If ``docs`` has the ``length_column``, a masked row gets its new length there.
    """
    leaks = find_secrets(docs, ownership, detectors).filter(
        "verdict IN ('live', 'shared')"
    )
    # A secret that starts beyond the reach of all earlier ones closes a stretch of text that stays.
    reached = derive_columns(
        derive_columns(leaks, start="value_start"),
        reach="""max(end) OVER (PARTITION BY row_key ORDER BY start, end
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
        last_end="max(end) OVER (PARTITION BY row_key)",
    )
    stretches = derive_columns(
        reached.filter("reach IS NULL OR start > reach"), reach="coalesce(reach, 0)"
    )
    scanned = derive_columns(
        _attach_findings(docs, stretches, ownership, "start", "reach", "last_end"),
        masked=_mask_text(mask),
    )
    changes = {"text": "masked", length_column: "length(masked)"}
    columns = {
        name: f"coalesce({changes.get(name, 'NULL')}, doc.{quoted(name)})"
        for name in docs.columns
    }
    return scanned.select(*named_columns(**columns))


def _mask_text(mask: str) -> str:
    """The text is cut as UTF-32, where a code point is found without walking over those before it."""
    before = """transform(scan.findings,
        gap -> substring(wide, int(4 * gap.reach + 1), int(4 * (gap.start - gap.reach))))"""
    after = "substring(wide, int(4 * scan.findings[0].last_end + 1))"
    # The added first character keeps the decoder from taking a stretch's own first one for a byte order mark.
    decoded = "substring(decode(concat(encode('.', 'UTF-32'), stretch), 'UTF-32'), 2)"
    joined = f"array_join(transform(array_append({before}, {after}), stretch -> {decoded}), {literal(mask)})"
    masked = f"transform(array(encode(doc.text, 'UTF-32')), wide -> {joined})[0]"
    return f"if(scan.findings IS NULL, NULL, {masked})"
