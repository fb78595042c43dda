"""Executable specifications: an independent DuckDB SQL reference implementation of each query.

Each statement lives in ``sql/<query>.sql`` in the query's package. It may reference the shared CTEs
in the packages' ``terms.sql`` files, which define ledger concepts on top of the raw tables.
"""

from pathlib import Path
from string import Template

from cashloom.catalogue import AREAS
from cashloom.functions.text import WHITESPACE

_PACKAGE = Path(__file__).parent
# In dependency order: later CTEs reference earlier ones.
_AREAS_WITH_TERMS = ("ledger", "plans", "reconcile", "history", "compare", "discovery")


def expand_shared_terms(statement: str) -> str:
    """Make a SELECT self-contained: prepend the shared CTEs and expand ``$WS`` to the whitespace characters."""
    whitespace = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    ctes = ",\n".join(
        (_PACKAGE / area / "terms.sql").read_text().rstrip()
        for area in _AREAS_WITH_TERMS
    )
    return Template(f"WITH\n{ctes}\nSELECT * FROM (\n{statement})").safe_substitute(
        WS=f"({whitespace})"
    )


def load_specifications() -> dict[str, str]:
    """Return a self-contained SELECT for each query, keyed by query name."""
    paths = sorted(
        path for area in AREAS for path in (_PACKAGE / area).glob("sql/*.sql")
    )
    return {path.stem: expand_shared_terms(path.read_text()) for path in paths}
