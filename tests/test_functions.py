import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest

from cashloom.functions import cells, findings, numbers, text, times
from cashloom.functions.expressions import literal
from cashloom.sources.local import local_table
from tests.comparing import rows

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

TEXT_CASES = {
    text.standard: {
        None: "",
        "": "",
        f"\t a b{WIDE_SPACE}\r\n": "a b",
        "é ": "é",
        "\x01a\x1f": "\x01a\x1f",
    },
    text.trimmed: {
        None: None,
        text.WHITESPACE: "",
        " a\t ": "a",
        " \na": "a",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    },
    text.right_trimmed: {" a\t ": " a", f"a{WIDE_SPACE} ": "a", "  ": ""},
    text.filled: {None: None, WIDE_SPACE: None, " x ": "x"},
    text.currency_code: {" rmb ": "CNY", "usd": "USD", None: None, " ": ""},
    text.filled_currency: {"Rmb": "CNY", " ": None, "eur\t": "EUR"},
    text.division_key: {None: "<NULL>", "  ": "<BLANK>", " EAST ": "EAST"},
    text.invoice_number: {
        "08482793   ": "08482793",
        "8482793": "08482793",
        "\t8482793.0": "08482793",
        "123456789.0": "123456789",
        "123456789": "123456789",
        "12.50": "12.50",
        "12.00": "12.00",
        ".0": ".0",
        "AB12": "AB12",
        "\N{ARABIC-INDIC DIGIT ONE}": "\N{ARABIC-INDIC DIGIT ONE}",
        " ": "",
        None: "",
    },
    cells.read_number: {" -12.5 ": Decimal("-12.5"), "9" * 16: Decimal("9" * 16)}
    | dict.fromkeys(
        ["9" * 17, "1e3", "+1", "1.", ".5", "1,000", "0." + "1" * 13, "", None]
    ),
    cells.read_whole_number: {"12": 12, "12.00": 12, "12.5": None},
    cells.read_serial_number: {" 000042": 42, "9" * 19: None, "-1": None},
    cells.read_time: {
        "2024-02-29": datetime(2024, 2, 29),
        "2026-03-08 02:30:00 ": datetime(2026, 3, 8, 2, 30),
    }
    | dict.fromkeys(
        [
            "2026-02-29",
            "2026-1-1",
            "2026-01-01T10:00:00",
            "2026-01-01 24:00:00",
            "0000-01-01",
            "now",
        ]
    ),
}


@pytest.mark.parametrize("rule", TEXT_CASES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    df = local_table(
        spark, [[value] for value in TEXT_CASES[rule]], "value string"
    ).repartition(2)
    assert dict(df.selectExpr("value", rule("value")).collect()) == TEXT_CASES[rule]


def test_text_fast_paths_match_python_reference_on_short_strings(spark):
    tokens = [
        "",
        " ",
        "\t",
        "\x1f",
        "\x7f",
        "!",
        "~",
        "\xa0",
        WIDE_SPACE,
        "\xe9",
        "rmb",
        "1234567",
        "0",
        ".0",
    ]
    inputs = {"".join(combination) for combination in product(tokens, repeat=4)}

    def get_expected_row(value: str) -> tuple:
        trimmed = value.strip(text.WHITESPACE)
        number = (
            trimmed.removesuffix(".0").zfill(8)
            if re.fullmatch(r"[0-9]+(\.0)?", trimmed)
            else trimmed
        )
        currency = "CNY" if trimmed == "rmb" else trimmed.upper()
        return (
            value,
            trimmed,
            value.rstrip(text.WHITESPACE),
            trimmed or None,
            trimmed != "",
            number,
            currency,
            trimmed == "rmb",
        )

    rules = (
        text.trimmed,
        text.right_trimmed,
        text.filled,
        text.is_filled,
        text.invoice_number,
        text.currency_code,
    )
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    results = rows(
        df, "value", *(rule("value") for rule in rules), text.has_code("value", "rmb")
    )
    assert results == [get_expected_row(value) for value in sorted(inputs)]


def evaluate(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    temporal_values = [date(2026, 1, 2), datetime(2026, 3, 8, 2, 30)]
    values = [
        "it's a \\ and ${env:HOME}",
        None,
        -3,
        1e-8,
        Decimal("1e-8"),
        *temporal_values,
    ]
    assert evaluate(spark, *map(literal, values)) == values


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, text.zero_pad("'42'", 6), text.zero_pad("'1234567'", 6)) == [
        "000042",
        "1234567",
    ]


def test_exact_subtract_preserves_twelve_decimal_places(spark):
    total = f"CAST('1000000000000000000.000000000001' AS {numbers.TOTAL})"
    assert evaluate(spark, numbers.exact_subtract(total, "1000000000000000000")) == [
        Decimal("1e-12")
    ]


def test_only_finite_nonzero_factors_are_usable(spark):
    factors = [
        f"double('{value}')" for value in ("nan", "inf", "-inf", "0", "-0.0", "-2")
    ]
    assert evaluate(spark, *map(numbers.usable, factors)) == [None] * 5 + [-2.0]


def test_tolerance_is_inclusive_and_null_is_neither_within_nor_beyond(spark):
    differences = ("-0.05", "0.050000000001", "NULL")
    assert evaluate(spark, *map(numbers.within, differences)) == [True, False, False]
    assert evaluate(spark, *map(numbers.beyond, differences)) == [False, True, False]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    before = literal(datetime(2026, 3, 8, 1, 59))
    after = literal(datetime(2026, 3, 8, 3, 0, 0, 5))
    assert evaluate(spark, times.seconds_after(after, before)) == [
        Decimal("3660.000005")
    ]
    assert evaluate(spark, times.midnight_after(before, 2)) == [datetime(2026, 3, 10)]


def test_date_range_includes_entire_end_date(spark):
    timestamps = map(literal, (datetime(2026, 6, 30, 23, 59, 59), datetime(2026, 7, 1)))
    assert evaluate(
        spark, *(times.in_date_range(ts, None, date(2026, 6, 30)) for ts in timestamps)
    ) == [True, False]


def test_findings_omit_unmet_conditions_and_empty_messages(spark):
    names = findings.concat_matching_names(
        {"B": "true", "X": "false", "Y": "boolean(NULL)", "A": "true"}
    )
    details = findings.format_details(N="1", M="NULL")
    message = findings.concat_messages(
        findings.prefix_with_label("BAD", names),
        findings.prefix_with_label("NONE", "''"),
        details,
    )
    assert evaluate(spark, message) == ["BAD:B,A | N=1,M="]
