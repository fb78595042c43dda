"""Expressions that strictly parse file cells and distinguish null from blank values."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from cashloom.functions.expressions import literal
from cashloom.functions.numbers import MONEY, finite
from cashloom.functions.text import is_blank, stripped

NUMBER_PATTERN = "-?[0-9]{1,16}([.][0-9]{1,12})?"
WHOLE_NUMBER_PATTERN = "-?[0-9]{1,16}([.]0{1,12})?"
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_PADDING = r"\p{IsWhite_Space}*"


def _read(cell: str, pattern: str, sql_type: str) -> str:
    matches_pattern = f"{cell} RLIKE {literal(f'^{_PADDING}{pattern}{_PADDING}$')}"
    return f"if({matches_pattern}, try_cast({stripped(cell)} AS {sql_type}), NULL)"


def read_number(cell: str) -> str:
    """Parse the cell as a ``MONEY`` decimal; null unless it is plain digits with an optional sign and fraction."""
    return _read(cell, NUMBER_PATTERN, MONEY)


def read_whole_number(cell: str) -> str:
    """Parse the cell as a bigint; null if it is not a valid number or has a non-zero fractional part."""
    return f"CAST({_read(cell, WHOLE_NUMBER_PATTERN, MONEY)} AS bigint)"


def read_serial_number(text: str) -> str:
    """Parse a document number string as a bigint; null unless it is 1 to 18 digits."""
    return _read(text, "[0-9]{1,18}", "bigint")


def read_time(cell: str) -> str:
    """Parse the cell as a timestamp; null unless it is a valid ``yyyy-MM-dd``, optionally with ``HH:mm:ss``."""
    return _read(cell, TIME_PATTERN, "timestamp_ntz")


def parse_cell(cell: str, data_type: DataType) -> str:
    """Parse the cell as the given ledger column type; null if parsing fails."""
    match data_type:
        case StringType():
            return cell
        case TimestampNTZType():
            return read_time(cell)
        case IntegralType():
            return f"try_cast({read_whole_number(cell)} AS {data_type.simpleString()})"
    return f"try_cast({read_number(cell)} AS {data_type.simpleString()})"


def format_cell(value: str, data_type: DataType) -> str:
    """Format a ledger value as a string that ``parse_cell`` can parse."""
    match data_type:
        case TimestampNTZType():
            return f"substring_index(string({value}), '.', 1)"
        case DoubleType():
            return f"string(try_cast({value} AS {MONEY}))"
    return f"string({value})"


def is_null(value: str, data_type: DataType) -> str:
    """Check whether a ledger value is null, treating non-finite doubles as null."""
    return f"({finite(value) if isinstance(data_type, DoubleType) else value} IS NULL)"


def value_state(value: str, data_type: DataType) -> str:
    """Classify a value as ``NULL``, ``BLANK`` or ``VALUE``. Only strings can be blank."""
    blank_condition = is_blank(value) if isinstance(data_type, StringType) else "false"
    return f"CASE WHEN {is_null(value, data_type)} THEN 'NULL' WHEN {blank_condition} THEN 'BLANK' ELSE 'VALUE' END"
