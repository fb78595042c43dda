"""Independent, brute-force reference implementations of the corpus jobs in DuckDB SQL."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read the query in ``sql/<name>.sql``. It expects a view named after each input table."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
