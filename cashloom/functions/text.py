"""Normalize the ledger's padded strings, codes and document numbers.

These expressions run on every key of every row. Nearly all stored text is ASCII with trailing spaces, so
each one has a fast path for that case and only searches for other whitespace in the few remaining rows.
"""

from cashloom.functions.expressions import literal

# The characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INVOICE_NUMBER_WIDTH = 8
NULL_KEY = "<NULL>"
BLANK_KEY = "<BLANK>"


def stripped(text: str, side: str = "BOTH") -> str:
    """Trim without the ``trimmed`` fast path: slower on padded text, but far less generated code. Use in rare branches."""
    return f"trim({side} {literal(WHITESPACE)} FROM {text})"


def _is_plain_ascii(text: str) -> str:
    """Check whether the text is ASCII and, ignoring trailing spaces, starts and ends with a visible character.

    Using the byte length as a character position only finds a character when the text is ASCII.
    """
    last_character = f"substr(rtrim({text}), octet_length(rtrim({text})))"
    return f"least({text}, {last_character}) >= '!'"


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace, preserving nulls."""
    return f"if({_is_plain_ascii(text)}, rtrim({text}), {stripped(text)})"


def right_trimmed(text: str) -> str:
    """Trim the trailing padding of a fixed-width column, preserving nulls."""
    return f"if({_is_plain_ascii(text)}, rtrim({text}), {stripped(text, 'TRAILING')})"


def standard(text: str) -> str:
    """Normalize text for comparison and display by trimming it and replacing null with ``''``."""
    return f"coalesce({trimmed(text)}, '')"


def filled(text: str) -> str:
    """Trim the text and convert blanks to null, so that ``coalesce`` and aggregates skip them."""
    return f"CASE WHEN {_is_plain_ascii(text)} THEN rtrim({text}) WHEN {stripped(text)} <> '' THEN {stripped(text)} END"


def is_blank(text: str) -> str:
    """Check whether the text is empty or only whitespace; null for null input."""
    return f"(({text} < '!' OR {text} > '~') AND {stripped(text, 'LEADING')} = '')"


def is_filled(text: str) -> str:
    """Check whether the text is neither null nor blank."""
    return f"({text} IS NOT NULL AND NOT {is_blank(text)})"


def has_code(column: str, code: str, trim_side: str = "BOTH") -> str:
    """Check whether a column equals ``code``, ignoring whitespace on ``BOTH`` sides or only ``TRAILING``; never null.

    The first two predicates are implied by the last, but unlike it they can be pushed down to the file or database scan.
    """
    code_literal = literal(code)
    is_equal = f"rtrim({column}) = {code_literal} OR {stripped(column, trim_side)} = {code_literal}"
    return f"({column} IS NOT NULL AND contains({column}, {code_literal}) AND ({is_equal}))"


def _normalize_currency(text: str, blank: str) -> str:
    code = f"upper({stripped(text)})"
    slow_path = (
        f"CASE {code} WHEN 'RMB' THEN 'CNY' WHEN '' THEN {blank} ELSE {code} END"
    )
    fast_path = f"upper(rtrim({text}))"
    return f"if({_is_plain_ascii(text)} AND {fast_path} <> 'RMB', {fast_path}, {slow_path})"


def same_currency(left: str, right: str) -> str:
    """Check whether two codes refer to the same currency, treating RMB and CNY as equal."""
    left = f"upper({stripped(left)})"
    right = f"upper({stripped(right)})"
    return (
        f"({left} = {right} OR concat({left}, '=', {right}) IN ('RMB=CNY', 'CNY=RMB'))"
    )


def currency_code(text: str) -> str:
    """Trim and uppercase a currency code and map RMB to CNY, preserving nulls."""
    return _normalize_currency(text, blank="''")


def standardize_currency(text: str) -> str:
    """Normalize a currency code, replacing null with ``''``."""
    return f"coalesce({currency_code(text)}, '')"


def filled_currency(text: str) -> str:
    """Normalize a currency code, converting blanks to null."""
    return _normalize_currency(text, blank="NULL")


def zero_pad(digits: str, width: int) -> str:
    """Left-pad with zeros to ``width``. Unlike a plain ``lpad``, this does not truncate longer values."""
    return f"lpad({digits}, greatest({width}, length({digits})), '0')"


def invoice_number(text: str) -> str:
    """Normalize an invoice number altered by a spreadsheet: drop a trailing ``.0`` and restore leading zeros."""
    number = stripped(text)
    padded_digits = zero_pad(f"substring_index({number}, '.', 1)", INVOICE_NUMBER_WIDTH)
    is_well_formed = f"octet_length(rtrim({text})) >= {INVOICE_NUMBER_WIDTH} AND NOT contains({text}, '.')"
    normalized = f"if({number} RLIKE '^[0-9]+([.]0)?$', {padded_digits}, {number})"
    return f"coalesce(if({_is_plain_ascii(text)} AND {is_well_formed}, rtrim({text}), {normalized}), '')"


def division_key(text: str) -> str:
    """Encode a division as a key, using distinct sentinel values for null and blank."""
    division = stripped(text)
    return f"CASE WHEN {text} IS NULL THEN '{NULL_KEY}' WHEN {division} = '' THEN '{BLANK_KEY}' ELSE {division} END"


def division_from_key(key: str) -> str:
    """Decode a division key back to its division value."""
    return f"CASE {key} WHEN '{NULL_KEY}' THEN NULL WHEN '{BLANK_KEY}' THEN '' ELSE {key} END"


def fallback_division_key(key: str) -> str:
    """Map the null division key to the blank key and vice versa; null for a named division."""
    return f"CASE {key} WHEN '{NULL_KEY}' THEN '{BLANK_KEY}' WHEN '{BLANK_KEY}' THEN '{NULL_KEY}' END"
