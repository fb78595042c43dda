"""Audit stored document numbers for gaps, duplicates and consistency with the counters."""

from pyspark.sql import DataFrame

from cashloom.functions.cells import read_serial_number
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.text import division_key, standard
from cashloom.ledger.counters import (
    COUNTER_KEY,
    LINE_ROLE,
    get_role_rows,
    get_live_counters,
)
from cashloom.ledger.keys import IS_R2, IS_STANDARD_HEADER
from cashloom.operators.joins import lookup_join, union_by_name
from cashloom.operators.ordered import with_lag
from cashloom.sources.ledger import Ledger


def get_used_numbers(ledger: Ledger) -> DataFrame:
    """Return every ``number`` used by a stored header or line, with its counter key."""
    company = standard("company")
    header_numbers = ledger["check_hdr"].selectExpr(
        f"if(string(try_cast({company} AS int)) = {company}, try_cast({company} AS int), NULL) AS companyno",
        f"{division_key('division')} AS division_key",
        f"""stack(4, 'CHECK_DOC_NO', doc_no, 'ACRN_CHECK_COUNTER', check_counter, 'BC_BATCH_NO', batch_no,
                  'R2_CHECK_NO', if({IS_R2}, {read_serial_number("check_no")}, NULL)) AS (role, number)""",
    )
    line_numbers = (
        ledger["check_line"]
        .filter(IS_R2)
        .select(
            "companyno",
            *named_columns(
                division_key=division_key("division"),
                role=f"'{LINE_ROLE}'",
                number="line",
            ),
        )
    )
    return union_by_name([header_numbers, line_numbers]).filter("number IS NOT NULL")


def check_counters_against_ledger(ledger: Ledger) -> DataFrame:
    """Check each non-conflicting counter for ledger numbers that exceed its current value."""
    counters = (
        get_live_counters(ledger["counterstbl"])
        .filter("NOT conflicting")
        .select(*COUNTER_KEY, "counter_value")
    )
    number_ahead_expr = "if(number > counter_value, number, NULL)"
    usage = (
        lookup_join(get_used_numbers(ledger), counters, COUNTER_KEY, "inner")
        .groupBy(*COUNTER_KEY)
        .agg(
            *named_columns(
                highest_used="max(number)",
                numbers_ahead=f"count(DISTINCT {number_ahead_expr})",
            )
        )
    )
    counters_with_usage = lookup_join(
        counters, usage, COUNTER_KEY, counts=["numbers_ahead"]
    )
    return derive_columns(
        counters_with_usage, status="if(numbers_ahead > 0, 'BEHIND', 'OK')"
    )


def reconcile_issued_numbers(ledger: Ledger, before: str, after: str) -> DataFrame:
    """Count the issued, found and missing numbers for each counter that advanced between two snapshots."""

    def get_max_counters(snapshot: str, alias: str) -> DataFrame:
        return (
            get_role_rows(ledger["counterstbl"], snapshot)
            .groupBy(*COUNTER_KEY)
            .agg(*named_columns(**{alias: "max(counter)"}))
        )

    ranges = (
        get_max_counters(before, "low")
        .join(get_max_counters(after, "high"), list(COUNTER_KEY))
        .filter("high > low")
    )
    found_counts = (
        lookup_join(get_used_numbers(ledger), ranges, COUNTER_KEY, "inner")
        .filter("number > low AND number <= high")
        .groupBy(*COUNTER_KEY)
        .agg(*named_columns(found="count(DISTINCT number)"))
    )
    return lookup_join(ranges, found_counts, COUNTER_KEY, counts=["found"]).select(
        *COUNTER_KEY,
        *named_columns(
            issued="high - low", found="found", missing="high - low - found"
        ),
    )


def find_sequence_anomalies(headers: DataFrame) -> DataFrame:
    """Find ``GAP`` ranges and ``REUSED`` numbers in the check number sequence of each company and division."""
    sequence_key = ("company", "division_key")
    check_numbers = headers.filter(IS_STANDARD_HEADER).select(
        "doc_no",
        *named_columns(
            company=standard("company"), division_key=division_key("division")
        ),
        *named_columns(number=read_serial_number("check_no")),
    )
    usage = (
        check_numbers.filter("number IS NOT NULL")
        .groupBy(*sequence_key, "number")
        .agg(*named_columns(uses="count(DISTINCT doc_no)"))
    )
    findings = with_lag(usage, sequence_key, "number", "previous").selectExpr(
        *sequence_key,
        """stack(2, 'GAP', previous + 1, number - 1, number - previous - 1,
                    'REUSED', number, number, if(uses > 1, uses, 0))
           AS (finding, first_number, last_number, number_count)""",
    )
    return findings.filter("number_count > 0")
